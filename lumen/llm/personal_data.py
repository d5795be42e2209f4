"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.llm.spans import Rule, add_spans, digits, masked

#: A decimal number of at most 255, with any leading zeros.
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


#: Length of an account number by country. It tells where a number with blanks ends and the next word begins.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
#: Single blanks may stand between the characters. Numbers of other countries, or of another length, are found without blanks.
ACCOUNT = (r"(?<![A-Z0-9])(?=[A-Z]{2}\x20?[0-9])(?:" + "|".join(rf"(?:{'|'.join(names.split())})(?:\x20?[0-9]){{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}(?![A-Z0-9])"
                                          for n, names in ACCOUNT_LENGTHS.items())
           + r"|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}+(?![A-Z0-9]))")


def luhn_valid(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def digit(i: Column) -> Column:
        d = F.substring(number, F.length(number) - i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    places = F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1)))
    return F.aggregate(places, F.lit(0), lambda a, i: a + digit(i)) % 10 == 0


def iban_valid(account: Column) -> Column:
    """Whether an account number leaves 1 modulo 97 (country and check digits moved to the end, letters as 10 to 35)."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(step(a, c))) == 1


def _card(v: Column) -> Column:
    n = digits(v)
    return F.length(n).between(12, 19) & luhn_valid(n)


#: Mail addresses, network addresses, payment cards and international phone numbers. A run of
#: characters is entered only at its start (or where the last match ended), which keeps long runs linear.
BASE_RULES = [
    Rule("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", lambda v: v.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")),
    Rule("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", test=_card),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda v: F.length(digits(v)).between(9, 15)),
]
#: Bank accounts need no context. National phone numbers look like many other numbers, so only
#: those with a telling word before them reach the threshold.
CONTEXT_RULES = [
    Rule("iban", ACCOUNT, test=lambda v: iban_valid(F.replace(v, F.lit(" "), F.lit(""))), score=0.9, context=r"(?i)\b(?:iban|account|konto|cuenta|compte)\b"),
    Rule("local_phone", r"(?<![0-9+])0[0-9]{1,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])", test=lambda v: F.length(digits(v)).between(9, 12),
         score=0.2, context=r"(?i)\b(?:tel|phone|call|fax|mobile|telefon|teléfono|téléphone)\b"),
]
RULES = BASE_RULES + CONTEXT_RULES


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """``doc_id, findings`` for every row of ``docs``; a NULL or empty text has none."""
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return add_spans(texts, "text", RULES, "findings", min_score).select("doc_id", "findings")


def mask_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with each finding in the text replaced by its kind, as in ``[email]``; other columns are unchanged."""
    spare = "_personal_text"
    found = add_spans(docs.withColumn(spare, F.coalesce(docs[text_col], F.lit(""))), spare, RULES, "_personal_spans", min_score)
    return found.withColumn(text_col, F.when(F.size("_personal_spans") == 0, F.col(text_col)).otherwise(
        masked(F.col(spare), F.col("_personal_spans")))).select(*docs.columns)
