"""URL rules as one bit-parallel automaton.

All glob rules are laid side by side in a row of 64-bit words, one bit per
literal character (Shift-And). Reading one byte of a URL moves every rule's
state at once: shift, then mask by the positions that accept the byte. A star
keeps the bit before it set. The states of all URLs of a batch advance together,
so the cost is the length of the URLs times the number of words, not of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands between host and path, where neither can hold it, so that a star in the host part stays there.
BORDER = "\x00"


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host, followed by the start of a path; it also fits all subdomains."""
    site: str
    allow: bool

    @property
    def glob(self) -> str:
        host, _, path = self.site.partition("/")
        return f"*.{host}{BORDER}/{path}*"


SITE_RULES = [UrlRule("org/", True), UrlRule("example.org/es/", False), UrlRule("example.org/en/1", False),
              UrlRule("com/fr/", True), UrlRule("com/de/", False)]
#: Hosts that serve adverts or bait. They decide only where no site rule fits.
BLOCKED_HOSTS = ["*.ads.*", "*.ads-*", "*.adserver.*", "*tracker.*", "*.track.*", "*-track.*", "*casino*", "*cheap-pills*", "*free-money*"]


class GlobAutomaton:
    """Tests many byte strings against many globs (``*``: any run, ``?``: any byte)."""

    def __init__(self, globs: Sequence[str]):
        literals: list[tuple[int | None, bool]] = []  # the byte (None: any), and whether a star follows
        first, last, self.open_start = [], [], []
        for glob in globs:
            raw = glob.encode()
            body = raw.lstrip(b"*")
            if not body:
                raise ValueError("a glob needs a character besides stars")
            self.open_start.append(len(raw) > len(body))
            first.append(len(literals))
            for i, byte in enumerate(body):
                if byte != ord("*"):
                    literals.append((None if byte == ord("?") else byte, body[i + 1:i + 2] == b"*"))
            last.append(len(literals) - 1)
        self.last, self.words = np.array(last), len(literals) // 64 + 1
        self.accepts = np.zeros((256, self.words), np.uint64)
        self.stays, self.always, self.at_start = (np.zeros(self.words, np.uint64) for _ in range(3))
        first_bits = np.zeros(self.words, np.uint64)
        for i, (byte, star) in enumerate(literals):
            word, bit = divmod(i, 64)
            self.accepts[slice(None) if byte is None else byte, word] |= np.uint64(1 << bit)
            if star:
                self.stays[word] |= np.uint64(1 << bit)
        for i, is_open in zip(first, self.open_start):
            word, bit = divmod(i, 64)
            first_bits[word] |= np.uint64(1 << bit)
            (self.always if is_open else self.at_start)[word] |= np.uint64(1 << bit)
        self.inner = ~first_bits

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A boolean for each text and glob."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        sizes, joined = lengths[order], np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        starts = np.cumsum(sizes) - sizes
        state = np.zeros((len(texts), self.words), np.uint64)
        one, top = np.uint64(1), np.uint64(63)
        for j in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -j, "left"))  # texts longer than j come first
            live = state[:n]
            moved = live << one
            moved[:, 1:] |= live[:, :-1] >> top
            moved = (moved & self.inner) | self.always
            if j == 0:
                moved |= self.at_start
            state[:n] = (moved & self.accepts[joined[starts[:n] + j]]) | (live & self.stays)
        found = np.empty((len(texts), len(self.last)), bool)
        found[order] = (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & one != 0
        return found


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: list[UrlRule] | None = None,
               blocked: list[str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    The longest site rule that fits decides. Without one, a host that fits a
    ``blocked`` glob is blocked and any other allowed. NULL URLs and those
    without ``://`` have an empty host and path, fit no rule and are allowed.
    """
    sites = sorted(SITE_RULES if rules is None else rules, key=lambda r: -len(r.site))
    hosts = BLOCKED_HOSTS if blocked is None else blocked
    globs = [r.glob for r in sites] + [f"{g}{BORDER}*" for g in hosts]

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        urls = [f".{h}{BORDER}{p}".encode() for h, p in zip(host.str.replace(BORDER, " "), path.str.replace(BORDER, " "))]
        found = GlobAutomaton(globs).matches(urls)
        by_site, bad_host = found[:, :len(sites)], found[:, len(sites):].any(axis=1)
        first = np.where(by_site.any(axis=1), by_site.argmax(axis=1), -1) if sites else np.full(len(urls), -1)
        allowed = [sites[i].allow if i >= 0 else not bad for i, bad in zip(first, bad_host)]
        return pd.DataFrame({"rule": [sites[i].site if i >= 0 else None for i in first],
                             "verdict": ["allow" if a else "block" for a in allowed]})

    parts = pages.select(pages[id_col].alias("page_id"), url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path"))
    return parts.withColumn("judged", judged("host", "path")).select("page_id", "host", "path", "judged.*")
