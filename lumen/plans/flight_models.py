"""Late-arrival and delay models on the flight table (Spark ML).

All models share one cleaned table (exact repeats and rows missing a delay
removed) and one repeatable 70/30 split by a hash of each row's values.
Training rows are cached for the iterative fits; metrics are exact
aggregates over the scored test rows (see ``lumen.ml.evaluation``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, PolynomialExpansion, SQLTransformer, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.ml import evaluation as ev
from lumen.ml import tuning
from lumen.ml.features import index_and_one_hot, split_rows, train_test
from lumen.plans.flights import FLIGHT_COLUMNS, clean_flights
from lumen.session import scratch_path

FEATURES = ["day_of_month", "day_of_week", "origin_airport_id", "dest_airport_id", "dep_delay"]
NUMERIC = FEATURES


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_flights(spark, data_dir).withColumn("label", (F.col("arr_delay") > 15).cast("double"))


def split(spark: SparkSession, data_dir: str):
    """Repeatable 70/30 split of the cleaned, labelled flights."""
    return train_test(labelled(spark, data_dir), 0.7, FLIGHT_COLUMNS)


def prob1(df: DataFrame, col: str = "probability") -> DataFrame:
    return df.withColumn("probability_1", vector_to_array(col)[1])


def logistic(reg: float = 0.3, iters: int = 10, features: str = "features", threshold: float = 0.5) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol="label", regParam=reg, maxIter=iters, threshold=threshold)


def logistic_pipeline(reg: float = 0.3, iters: int = 10, cols=FEATURES, threshold: float = 0.5) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=list(cols), outputCol="features"), logistic(reg, iters, threshold=threshold)])


def auc_of(scored: DataFrame) -> float:
    return ev.auc_value(prob1(scored), "label", "probability_1")


# ---------------------------------------------------------------- split and classifier

def flight_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned flight with its repeatable 'train' or 'test' assignment."""
    return split_rows(clean_flights(spark, data_dir), 0.7, FLIGHT_COLUMNS)


def flight_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of late arrival; held-out confusion counts, precision, recall and AUC."""
    train, test = split(spark, data_dir)
    model = tuning.fit_cached(logistic_pipeline(), train)
    model.write().save(scratch_path(spark, "flight_classifier"))
    scored = prob1(model.transform(test))
    m = ev.binary_metrics(scored, "label", "prediction").first()
    auc = ev.auc_value(scored, "label", "probability_1")
    row = (train.count(), m.tp + m.fp + m.tn + m.fn, m.tp, m.fp, m.tn, m.fn, m.precision, m.recall, auc)
    return spark.createDataFrame([row], "train_rows bigint, test_rows bigint, tp bigint, fp bigint, tn bigint, fn bigint, "
                                        "precision double, recall double, auc double")


def flight_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the classifier when the probability threshold is 0.5 and 0.35."""
    train, test = split(spark, data_dir)
    scored = prob1(tuning.fit_cached(logistic_pipeline(), train).transform(test))
    return ev.threshold_metrics(scored, "label", F.col("probability_1"), [0.5, 0.35]).select(
        "threshold", "tp", "fp", "tn", "fn", "precision", "recall")


def flight_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model against a 20-tree random forest by held-out AUC."""
    train, test = split(spark, data_dir)
    asm = VectorAssembler(inputCols=FEATURES, outputCol="features")
    models = {
        "logistic_regression": Pipeline(stages=[asm, logistic()]),
        "random_forest": Pipeline(stages=[asm, RandomForestClassifier(featuresCol="features", labelCol="label",
                                                                      numTrees=20, seed=42)]),
    }
    rows = [(name, float(auc_of(tuning.fit_cached(p, train).transform(test)))) for name, p in models.items()]
    ranked = sorted(rows, key=lambda r: -r[1])
    out = [(name, auc, ranked.index((name, auc)) + 1) for name, auc in rows]
    return spark.createDataFrame(out, "model string, auc double, rank int")


def flight_coefficient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the late-arrival logistic model with carrier indicators; rank ascending, share of zeros."""
    train, _ = split(spark, data_dir)
    stages = index_and_one_hot("carrier", drop_last=False)
    pipe = Pipeline(stages=[*stages, VectorAssembler(inputCols=[*FEATURES, "carrier_vec"], outputCol="features"), logistic()])
    model = tuning.fit_cached(pipe, train)
    labels = model.stages[0].labels
    names = FEATURES + [f"carrier={c}" for c in labels]
    w = model.stages[-1].coefficients.toArray().tolist()
    zero = sum(1 for x in w if x == 0.0) / len(w)
    order = sorted(range(len(w)), key=lambda i: (w[i], names[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(names[i], float(w[i]), rank[i], float(zero)) for i in range(len(w))],
                                 "feature string, weight double, rank int, zero_share double")


def flight_decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and probability of late arrival over a departure-delay by weekday mesh."""
    train = labelled(spark, data_dir)
    model = tuning.fit_cached(logistic_pipeline(cols=["dep_delay", "day_of_week"]), train)
    mesh = spark.range(43 * 7).select((F.lit(-30) + 5 * F.floor(F.col("id") / 7)).cast("int").alias("dep_delay"),
                                      (F.lit(1) + F.col("id") % 7).cast("int").alias("day_of_week"))
    scored = prob1(model.transform(mesh))
    return scored.select("dep_delay", "day_of_week", F.col("probability_1").alias("probability"),
                         F.col("prediction").cast("int").alias("predicted"))


# ---------------------------------------------------------------- tuning

def auc_score(model, rows: DataFrame) -> float:
    """Area under the ROC curve of a fitted model's probability of late arrival on ``rows``."""
    return auc_of(model.transform(rows))


def accuracy_score(model, rows: DataFrame) -> float:
    return ev.accuracy(model.transform(rows), "label", "prediction").first()["accuracy"]


def flight_tuning_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid of regularization, iterations and threshold chosen on one 80/20 validation split.

    The threshold does not change the fit or the AUC, so each (regularization, iterations)
    pair is fitted once and its score is shared by both thresholds.
    """
    train, test = split(spark, data_dir)
    fits = [(r, i) for r in (0.3, 0.1, 0.01) for i in (10, 5)]
    scores, _ = tuning.grid_search_holdout(train, fits, lambda g: logistic_pipeline(*g), auc_score, 0.8, FLIGHT_COLUMNS)
    auc = dict(scores)
    grid = [(r, i, t) for r in (0.3, 0.1, 0.01) for i in (10, 5) for t in (0.35, 0.30)]
    best = max(grid, key=lambda g: (auc[(g[0], g[1])], -grid.index(g)))
    test_auc = float(auc_score(tuning.fit_cached(logistic_pipeline(best[0], best[1], threshold=best[2]), train), test))
    rows = [(r, i, t, auc[(r, i)], (r, i, t) == best, test_auc) for r, i, t in grid]
    return spark.createDataFrame(rows, "reg_param double, max_iter int, threshold double, validation_auc double, "
                                       "chosen boolean, test_auc double")


def flight_cross_validation(spark: SparkSession, data_dir: str, folds: int = 2) -> DataFrame:
    """Logistic grid chosen by stratified k-fold AUC on the training rows, then tested."""
    train, test = split(spark, data_dir)
    grid = [(r, i) for r in (0.3, 0.01) for i in (10, 5)]
    means, best = tuning.grid_search_cv(train, "label", grid, lambda g: logistic_pipeline(*g), auc_score, folds,
                                        FLIGHT_COLUMNS)
    test_auc = float(auc_score(tuning.fit_cached(logistic_pipeline(*best), train), test))
    return spark.createDataFrame([(r, i, m, (r, i) == best, test_auc) for (r, i), m in means],
                                 "reg_param double, max_iter int, mean_auc double, chosen boolean, test_auc double")


def flight_validation_curve(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Mean and deviation of train and test AUC over stratified folds, by tree depth 1 to 6."""
    asm = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def make(depth):
        return Pipeline(stages=[asm, DecisionTreeClassifier(featuresCol="features", labelCol="label",
                                                            maxDepth=depth, seed=42)])

    rows = tuning.validation_curve(labelled(spark, data_dir), "label", range(1, 7), make, auc_score, folds, FLIGHT_COLUMNS)
    return spark.createDataFrame(rows, "depth int, train_mean double, train_sd double, test_mean double, test_sd double")


def flight_split_sensitivity(spark: SparkSession, data_dir: str, fractions=(0.1, 0.3, 0.5, 0.7), repeats: int = 5) -> DataFrame:
    """Mean and deviation of test accuracy by training fraction over repeated seeded splits."""
    rows = tuning.split_sensitivity(labelled(spark, data_dir), fractions, repeats, lambda p: logistic_pipeline(), None,
                                    accuracy_score, FLIGHT_COLUMNS)
    return spark.createDataFrame(rows, "fraction double, mean_accuracy double, sd_accuracy double")


# ---------------------------------------------------------------- decision tree pipeline

def tree_pipeline() -> Pipeline:
    """Seven stages: label, carrier index, numeric assembly, min-max scaling, final assembly, vector indexing, tree.

    The vector indexer tells the tree which features are categories: those with at most 32 values.
    """
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, CAST(arr_delay > 15 AS DOUBLE) AS label FROM __THIS__"),
        StringIndexer(inputCol="carrier", outputCol="carrier_idx", stringOrderType="frequencyDesc", handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC, outputCol="numeric"),
        MinMaxScaler(inputCol="numeric", outputCol="numeric_scaled"),
        VectorAssembler(inputCols=["numeric_scaled", "carrier_idx"], outputCol="assembled"),
        VectorIndexer(inputCol="assembled", outputCol="features", maxCategories=32, handleInvalid="keep"),
        DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=5, seed=42, maxBins=64),
    ])


def fitted_tree(spark: SparkSession, data_dir: str):
    train, test = train_test(clean_flights(spark, data_dir), 0.7, FLIGHT_COLUMNS)
    model = tuning.fit_cached(tree_pipeline(), train)
    path = scratch_path(spark, "flight_tree")
    model.write().save(path)
    return PipelineModel.load(path), test


def flight_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the seven-stage tree pipeline, save it, reload it and score the test flights."""
    model, test = fitted_tree(spark, data_dir)
    scored = prob1(model.transform(test))
    # a leaf with probability exactly 0.5 is reported as class 1, matching the 0.5 cut on the probability
    scored = scored.withColumn("prediction", (F.col("probability_1") >= 0.5).cast("double"))
    return scored.select(*FEATURES[:2], "carrier", *FEATURES[2:], "label", "prediction", "probability_1")


def flight_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked feature importances of the tree, its tree count and its rules as text."""
    model, _ = fitted_tree(spark, data_dir)
    tree = model.stages[-1]
    names = NUMERIC + ["carrier"]
    imp = tree.featureImportances.toArray().tolist()
    order = sorted(range(len(names)), key=lambda i: (-imp[i], names[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rules = tree.toDebugString
    return spark.createDataFrame([(names[i], float(imp[i]), rank[i], 1, rules) for i in range(len(names))],
                                 "feature string, importance double, rank int, trees int, rules string")


# ---------------------------------------------------------------- regression

def linear(reg: float, l1: float = 0.0, iters: int = 100, features: str = "features") -> LinearRegression:
    return LinearRegression(featuresCol=features, labelCol="arr_delay", regParam=reg, elasticNetParam=l1, maxIter=iters)


def flight_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of arrival delay; held-out RMSE and R-squared and the departure-delay weight."""
    train, test = split(spark, data_dir)
    model = tuning.fit_cached(Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), linear(0.3, 0.0, 10)]), train)
    m = ev.regression_metrics(model.transform(test), "arr_delay", "prediction")
    coef = float(model.stages[-1].coefficients[FEATURES.index("dep_delay")])
    return m.select(F.col("rows").alias("test_rows"), "rmse", "r2", F.lit(coef).alias("dep_delay_coef"))


def flight_ridge_lasso_sweep(spark: SparkSession, data_dir: str, strengths=(0.01, 0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """L2 and L1 penalty sweep: train and test R-squared and coefficients above 1e-6 in magnitude."""
    train, test = split(spark, data_dir)
    asm = VectorAssembler(inputCols=FEATURES, outputCol="features")
    tr, te = asm.transform(train).cache(), asm.transform(test)
    rows = []
    for penalty, l1 in (("l2", 0.0), ("l1", 1.0)):
        for s in strengths:
            model = linear(s, l1).fit(tr)
            nonzero = sum(1 for w in model.coefficients.toArray() if abs(w) > 1e-6)
            rows.append((penalty, float(s), ev.r2_value(model.transform(tr), "arr_delay", "prediction"),
                         ev.r2_value(model.transform(te), "arr_delay", "prediction"), nonzero))
    tr.unpersist()
    return spark.createDataFrame(rows, "penalty string, strength double, train_r2 double, test_r2 double, nonzero int")


def polynomial_regression(spark: SparkSession, data_dir: str, strength: float = 0.1) -> DataFrame:
    """Degree-2 expansion of departure delay and day fields with a ridge fit of arrival delay."""
    train, test = split(spark, data_dir)
    cols = ["dep_delay", "day_of_month", "day_of_week"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            PolynomialExpansion(inputCol="raw", outputCol="features", degree=2),
                            linear(strength, 0.0)])
    model = tuning.fit_cached(pipe, train)
    terms = model.stages[-1].numFeatures
    return spark.createDataFrame([(int(terms), ev.r2_value(model.transform(train), "arr_delay", "prediction"),
                                   ev.r2_value(model.transform(test), "arr_delay", "prediction"))],
                                 "terms int, train_r2 double, test_r2 double")
