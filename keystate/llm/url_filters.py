"""URL filtering with a bit-parallel automaton over glob rules.

All globs are packed into one row of 64-bit words, one bit per automaton state.
Every URL of a batch advances through its characters at the same time, so one
step of a few word operations moves all rules over one character of all URLs.

Globs are matched against the canonical form ``.host/path`` from end to end:
``*`` stands for any run of characters without a slash (it stays inside the host
or inside one path segment), ``**`` for any run, ``?`` for one character other
than a slash.  Everything else stands for itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """``action`` (allow or block) for a host with all its subdomains, from a path prefix on."""

    action: str
    prefix: str

    @property
    def glob(self) -> str:
        return f"*.{self.prefix}**"


#: Prefix rules of the corpus; the longest that fits a URL decides.
PREFIX_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def host_globs(word: str, joints: str = ".-") -> tuple[str, ...]:
    """Globs for hosts that hold ``word`` as a whole name between ``joints``, with or without a path."""
    return tuple(f"*{left}{word}{right}" for left in joints for right in ("", "/**", *(f"{joint}**" for joint in joints)))


#: Hosts named for gambling, adult or spam content, blocked where no prefix rule fits.  The
#: last two words also stand in harmless names (``adult-education``), so they count as whole labels only.
BLOCKED_GLOBS = tuple(
    glob
    for word, joints in (("casino", ".-"), ("casinos", ".-"), ("bets", ".-"), ("betting", ".-"), ("porn", ".-"), ("adult", "."), ("spam", "."))
    for glob in host_globs(word, joints)
)


class GlobAutomaton:
    """Simulates all globs at once; :meth:`first_match` gives the first glob that fits each text."""

    def __init__(self, globs: list[str]):
        tokens: list[tuple[int, int | None]] = []  # state, byte that leads to it (None: any but a slash)
        loops: list[tuple[int, bool]] = []  # state, whether its loop also takes a slash
        starts, accepts, state = [], [], 0
        for glob in globs:
            starts.append(state)
            raw, i = glob.encode("utf-8"), 0
            while i < len(raw):
                if raw[i] == 42:
                    double = raw[i + 1 : i + 2] == b"*"
                    loops.append((state, double))
                    i += 1 + double
                    continue
                state += 1
                tokens.append((state, None if raw[i] == 63 else raw[i]))
                i += 1
            accepts.append(state)
            state += 1
        self.words = max(1, -(-state // 64))
        self.takes = np.zeros((256, self.words), dtype=np.uint64)
        self.stays = np.zeros((256, self.words), dtype=np.uint64)
        self.start = np.zeros(self.words, dtype=np.uint64)
        for s in starts:
            self.start[s // 64] |= self._bit(s)
        for s, byte in tokens:
            rows = [b for b in range(256) if b != 47] if byte is None else [byte]
            self.takes[rows, s // 64] |= self._bit(s)
        for s, slash in loops:
            rows = [b for b in range(256) if slash or b != 47]
            self.stays[rows, s // 64] |= self._bit(s)
        self.accepts = accepts

    @staticmethod
    def _bit(state: int) -> np.uint64:
        return np.uint64(1 << (state % 64))

    def first_match(self, texts: list[str]) -> np.ndarray:
        """Index of the first glob that matches each text, or -1."""
        raw = [t.encode("utf-8", "replace") for t in texts]
        lengths = np.array([len(r) for r in raw], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        flat = np.frombuffer(b"".join(raw), dtype=np.uint8)
        offsets = (np.cumsum(lengths) - lengths)[order]
        active = np.repeat(self.start[None, :], len(raw), axis=0)
        left = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        for step, n in enumerate(left):  # the n longest texts still have a character at this step
            char = flat[offsets[:n] + step]
            now = active[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            active[:n] = (moved & self.takes[char]) | (now & self.stays[char])
        found = np.full(len(raw), -1, dtype=np.int32)
        for rule in range(len(self.accepts) - 1, -1, -1):
            s = self.accepts[rule]
            found[(active[:, s // 64] & self._bit(s)) != 0] = rule
        result = np.empty_like(found)
        result[order] = found
        return result


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    host = F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def judge_urls(
    spark: SparkSession,
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = PREFIX_RULES,
    blocked: tuple[str, ...] = BLOCKED_GLOBS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``rule`` is the longest prefix rule that fits (of equally long ones the first
    given), or null; its action is the verdict.  Without one, ``blocked`` globs
    block and all other URLs are allowed.  A null URL, or one without ``://``, has
    an empty host and path and is allowed.  Repeated rows are judged each; other
    columns of ``pages`` are ignored.
    """
    ship_package(spark)
    ranked = sorted(rules, key=lambda r: -len(r.prefix))
    globs = [r.glob for r in ranked] + list(blocked)

    @F.pandas_udf("int")
    def first_rule(batches: pd.Series) -> pd.Series:
        return pd.Series(GlobAutomaton(globs).first_match(batches.tolist()))

    host, path = host_and_path(F.col("url"))
    named = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    parts = named.select("page_id", host.alias("host"), path.alias("path"))
    found = parts.withColumn("found", first_rule(F.concat(F.lit("."), "host", "path")))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("found") < 0, "allow").otherwise("block")
    for i, r in enumerate(ranked):
        rule = F.when(F.col("found") == i, r.prefix).otherwise(rule)
        verdict = F.when(F.col("found") == i, r.action).otherwise(verdict)
    return found.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every URL of the ``pages`` table."""
    return judge_urls(spark, spark.read.parquet(f"{folder}/pages.parquet"))
