"""Quality rules on the words of a text and on how well public vocabularies fit it.

A vocabulary trained on ordinary prose spends few tokens on prose. Noise shows
as few characters per token, as characters that fall back to single bytes, or
as a token distribution with little information. Each language or script has
its own band for the three measures, and a text outside its band is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.llm.tokens import STORED_BYTES, read_vocabulary, slices, stored_size, worker_tool
from lumen.session import cut_lineage, discard

BLANKS = b" \t\n\x0b\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50


@dataclass(frozen=True)
class Band:
    """Accepted characters per token, largest share of byte tokens, and least entropy of the tokens in bits."""
    low: float
    high: float
    fallback: float
    entropy: float


#: By language where it is known, else by script. Scripts outside the vocabulary's training data
#: fall back to bytes often, and their characters carry more each.
BANDS = {
    "en": Band(1.4, 9.0, 0.10, 5.0), "de": Band(1.4, 9.0, 0.10, 5.0), "es": Band(1.3, 9.0, 0.10, 5.0), "fr": Band(1.3, 9.0, 0.10, 5.0),
    "latin": Band(1.2, 9.0, 0.25, 4.8), "cyrillic": Band(1.0, 8.0, 0.30, 4.8), "other": Band(0.25, 8.0, 1.0, 4.0),
}
LATIN, CYRILLIC, LETTER = re.compile("[A-Za-zÀ-ɏ]"), re.compile("[Ѐ-ԯ]"), re.compile(r"[^\W\d_]")


def script(text: str) -> str:
    """``latin`` or ``cyrillic`` where more than half of the letters are, else ``other``."""
    letters = sum(1 for _ in LETTER.finditer(text))
    for name, pattern in (("latin", LATIN), ("cyrillic", CYRILLIC)):
        if 2 * sum(1 for _ in pattern.finditer(text)) > letters:
            return name
    return "other"


class Fertility:
    """Token statistics of texts. Words are encoded once each, as a space separates tokens in any case."""

    def __init__(self, vocabulary: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=vocabulary)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.forget()

    def forget(self) -> None:
        self.words: dict[bytes, bytes] = {}
        self.stored = 0

    def learn(self, needed: set[bytes]) -> None:
        new = needed.difference(self.words)
        if self.stored + stored_size(new) > STORED_BYTES:
            self.forget()
            new = needed
        self.stored += stored_size(new)
        fresh = list(new)
        for word, ids in zip(fresh, self.model.encode([w.decode(errors="replace") for w in fresh], num_threads=1)):
            self.words[word] = np.array(ids, "<u4").tobytes()

    def measure(self, words: list[bytes]) -> tuple[int, float, float]:
        """Tokens, share of byte tokens, and entropy in bits."""
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")
        if not len(ids):
            return 0, 0.0, 0.0
        counts = np.bincount(ids)
        share = counts[counts > 0] / len(ids)
        return len(ids), float(self.is_byte[ids].mean()), float(-(share * np.log2(share)).sum())


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs twice or more, its first occurrence included."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    windows = (h[:-2] * mix + h[1:-1]) * mix + h[2:]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
TOKEN_MEASURES = "chars_per_token double, byte_share double, token_entropy double"
MEASURES = f"{COUNTS}, {TOKEN_MEASURES}, script string"


def _names(fields: str) -> list[str]:
    return [f.split()[0] for f in fields.split(", ")]


def measure(text: str, raw: bytes, words: list[bytes], lang: str | None, model: Fertility, bands: dict[str, Band]) -> tuple:
    """The values of ``MEASURES`` for one text. The script is only told where the language has no band."""
    n_words, n_repeat = len(words), repeated_words(words)
    n_tokens, fallback, entropy = model.measure(words)
    failed = n_words < MIN_WORDS or 100 * n_repeat > 50 * n_words
    chars = len(text) - (len(raw) - len(raw.translate(None, BLANKS)))
    return (n_words, chars, len(raw) - len(raw.translate(None, SYMBOLS)), repeated_lines(raw), n_repeat,
            failed, chars / n_tokens if n_tokens else 0.0, fallback, entropy, None if lang in bands else script(text))


def with_verdict(measures: Column, lang: Column, bands: dict[str, Band]) -> Column:
    """The counts, ``kept`` and the token measures as one struct; ``kept`` tells whether the text passes all rules."""
    limits = F.create_map(*chain.from_iterable((F.lit(name), F.struct(*[F.lit(float(v)).alias(k) for k, v in asdict(band).items()])) for name, band in bands.items()))
    band = F.coalesce(F.try_element_at(limits, lang), F.try_element_at(limits, measures["script"]))
    fits = (measures["chars_per_token"].between(band["low"], band["high"]) & (measures["byte_share"] <= band["fallback"])
            & (measures["token_entropy"] >= band["entropy"]))
    return F.struct(*[measures[c].alias(c) for c in _names(COUNTS)], (fits & ~measures["base_failed"]).alias("kept"),
                    *[measures[c].alias(c) for c in _names(TOKEN_MEASURES)])


def text_measures(text: Column, lang: Column, folder: str | None = None, vocabulary: str = "piece_bpe_32k.model",
                  bands: dict[str, Band] = BANDS) -> Column:
    """A struct of ``MEASURES`` for each text."""
    data = read_vocabulary(vocabulary, folder)

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        model = worker_tool(Fertility, data)
        for texts, langs in batches:
            rows, names = [], iter(langs)
            for part in slices(texts.tolist()):
                raw = [t.encode() for t in part]
                words = [r.split() for r in raw]
                model.learn(set(chain.from_iterable(words)))
                rows += [measure(t, r, w, next(names), model, bands) for t, r, w in zip(part, raw, words)]
            yield pd.DataFrame(rows, columns=_names(MEASURES))
        model.forget()

    return measured(F.coalesce(text, F.lit("")), lang)


def quality(text: Column, lang: Column | None = None, folder: str | None = None, vocabulary: str = "piece_bpe_32k.model",
            bands: dict[str, Band] | None = None) -> Column:
    """A struct with the counts, the token measures and the verdict ``kept`` for each text.

    NULL and empty texts have no words and fail. A text whose language is NULL
    or has no band is judged by its script.
    """
    limits, lang = BANDS if bands is None else bands, (F.lit(None) if lang is None else lang).cast("string")
    return with_verdict(text_measures(text, lang, folder, vocabulary, limits), lang, limits)


def _measured(docs: DataFrame, id_col: str, text_col: str, lang_col: str, folder: str | None) -> DataFrame:
    """``doc_id, lang, m``: the measures of every text, stored without the texts."""
    lang = docs[lang_col].cast("string")
    return cut_lineage(docs.select(docs[id_col].alias("doc_id"), lang.alias("lang"), text_measures(docs[text_col], lang, folder).alias("m")))


def _bands_of_good(measured: DataFrame, labels: DataFrame, id_col: str, label_col: str, loss: float, fewest: int) -> dict[str, Band]:
    good = labels.where(labels[label_col] == 1).select(labels[id_col].alias("doc_id"))
    rows = measured.join(good, "doc_id").where("lang is not null and not m.base_failed")

    def limit(measure: str, share: float, rounded: Callable[..., Column]) -> Column:
        # in steps of 0.0001 towards the loose side, so that the distinct values to be ranked stay few
        return F.percentile(rounded(F.col(f"m.{measure}") * 10_000) / 10_000, F.lit(share))

    limits = rows.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), limit("chars_per_token", loss, F.floor).alias("low"), limit("chars_per_token", 1 - loss / 4, F.ceil).alias("high"),
        limit("byte_share", 1 - loss / 4, F.ceil).alias("fallback"), limit("token_entropy", loss / 4, F.floor).alias("entropy"))
    return BANDS | {r["lang"]: Band(r["low"], r["high"], max(r["fallback"], 0.01), r["entropy"]) for r in limits.where(F.col("n") >= fewest).collect()}


def fit_bands(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", label_col: str = "quality",
              folder: str | None = None, loss: float = 0.004, fewest: int = 100) -> dict[str, Band]:
    """Bands for the languages of all texts that are labelled good (1): each limit lets all but ``loss`` of them pass.

    Languages with fewer than ``fewest`` good texts keep their band of ``BANDS``.
    """
    measured = _measured(docs, id_col, text_col, lang_col, folder)
    bands = _bands_of_good(measured, labels, id_col, label_col, loss, fewest)
    discard(measured)
    return bands


def fitted_quality_measures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                            label_col: str = "quality", folder: str | None = None, loss: float = 0.004, fewest: int = 100) -> DataFrame:
    """``quality_measures`` with the bands of ``fit_bands``. Every text is measured only once."""
    measured = _measured(docs, id_col, text_col, lang_col, folder)
    bands = _bands_of_good(measured, labels, id_col, label_col, loss, fewest)
    return measured.select("doc_id", with_verdict(F.col("m"), F.col("lang"), bands).alias("verdict")).select("doc_id", "verdict.*")


def quality_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang",
                     folder: str | None = None, bands: dict[str, Band] | None = None) -> DataFrame:
    """``doc_id`` and the fields of ``quality`` for every row, repeats included."""
    verdict = quality(docs[text_col], docs[lang_col] if lang_col else None, folder, bands=bands)
    return docs.select(docs[id_col].alias("doc_id"), verdict.alias("verdict")).select("doc_id", "verdict.*")


def keep_good_documents(docs: DataFrame, text_col: str = "text", lang_col: str | None = "lang", folder: str | None = None,
                        bands: dict[str, Band] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes, unchanged. Nothing is shuffled."""
    return docs.where(quality(docs[text_col], docs[lang_col] if lang_col else None, folder, bands=bands)["kept"])
