"""Secret scan in Spark SQL functions only.

Three patterns find assigned passwords, access keys and hex keys. Beyond those,
long runs of key characters are candidates: a window slides over each, symbol
counts and the Shannon entropy follow by one character in and one out, and a
window above its character class's threshold makes the candidate a secret, unless
the allow-list knows it as harmless.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGN = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, group whose length counts, least length of that group.
BASE_KINDS = [("assign", _ASSIGN, 1, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24)]
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
KINDS = [*(kind for kind, *_ in BASE_KINDS), "entropy"]

WINDOW = 20
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Character classes in order of choice, and the bits per character from which a window is a secret.
CLASS_BITS = [("^[0-9]+$", 9.0), ("^[0-9a-fA-F]+$", 2.9), ("^(?=.*[0-9])(?=.*[A-Za-z]).*$", 3.6), ("^(?=.*[a-z])(?=.*[A-Z]).*$", 4.0)]
ALLOWED = [
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUID
    "(?i)example|placeholder|xxxx",
    "^[/_-]?([A-Za-z]+[/_-])+[A-Za-z]*$|^[-_=+/]+$",  # paths, identifiers and rulers
]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each value with all before it, in steps that double the reach."""
    count = F.ceil(F.log2(F.size(values) + 1)).cast("int")
    reaches = F.transform(F.sequence(F.lit(0), count), lambda k: F.pow(F.lit(2.0), k).cast("int"))

    def double(reached: Column, by: Column) -> Column:
        return F.transform(reached, lambda x, i: F.when(i >= by, combine(x, F.get(reached, i - by))).otherwise(x))

    return F.aggregate(reaches, values, double)


def _with_spans(frame: DataFrame, kind: str, pattern: str, group: int, least: int) -> DataFrame:
    """Add a column named after the kind with its spans: start, kind number, end, value."""
    frame = frame.withColumn("found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    some = F.size("found") > 0
    measured = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else F.col("found")
    # The lengths of the matches and of what lies between them give the places.
    frame = frame.withColumn("between", F.when(some, F.split("text", pattern, -1))).withColumn("measured", F.when(some, measured))
    lengths = F.zip_with(F.slice("between", 1, F.size("found")), "found", lambda gap, match: F.length(gap) + F.length(match))
    frame = frame.withColumn("lengths", lengths).withColumn("ends", _running(F.col("lengths"), lambda a, b: a + b))
    spans = F.transform(
        "found",
        lambda match, i: F.struct(
            (F.get("ends", i) - F.length(match)).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            F.get("ends", i).alias("end"),
            F.when(F.length(F.get("measured", i)) >= least, match).alias("value"),
        ),
    )
    return frame.withColumn(kind, F.filter(spans, lambda s: s["value"].isNotNull())).drop("found", "between", "measured", "lengths", "ends")


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def highest_entropy(text: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any full window of the text."""
    entering = F.filter(F.split(text, ""), lambda c: c != "")
    leaving = F.concat(F.array_repeat(F.lit(None).cast("string"), WINDOW), entering)
    moves = F.filter(F.zip_with(entering, leaving, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), lambda m: m["a"].isNotNull())
    places = F.transform(
        moves,
        lambda m: F.struct(F.position(m["a"], F.lit(SYMBOLS)).alias("a"), F.coalesce(F.position(m["b"], F.lit(SYMBOLS)), F.lit(-1)).alias("b")),
    )

    def state(seen: Column, counts: Column, total: Column, best: Column) -> Column:
        return F.struct(seen.alias("seen"), counts.alias("counts"), total.alias("total"), best.alias("best"))

    def move(s: Column, m: Column) -> Column:
        left = F.get(s["counts"], F.greatest(m["b"], F.lit(0)))
        entered = F.get(s["counts"], m["a"]) - (m["a"] == m["b"]).cast("int")
        total = s["total"] + F.when(m["b"] >= 0, _weight(left - 1) - _weight(left)).otherwise(F.lit(0.0)) + _weight(entered + 1) - _weight(entered)
        counts = F.transform(s["counts"], lambda c, k: c + (k == m["a"]).cast("int") - (k == m["b"]).cast("int"))
        bits = F.when(s["seen"] + 1 >= WINDOW, F.lit(math.log2(WINDOW)) - total / WINDOW).otherwise(F.lit(0.0))
        return state(s["seen"] + 1, counts, total, F.greatest(s["best"], bits))

    empty = state(F.lit(0), F.array_repeat(F.lit(0), len(SYMBOLS) + 1), F.lit(0.0), F.lit(0.0))
    return F.aggregate(places, empty, move, lambda s: s["best"])


def _is_secret(value: Column) -> Column:
    harmless, threshold = F.lit(False), F.lit(99.0)
    for pattern in ALLOWED:
        harmless = harmless | value.rlike(pattern)
    for pattern, bits in reversed(CLASS_BITS):
        threshold = F.when(value.rlike(pattern), F.lit(bits)).otherwise(threshold)
    return F.when(harmless, False).otherwise(highest_entropy(value) >= threshold)


def with_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Find the secrets in each row's whole text.

    Returns `row` (all columns of `docs` as they are), `text` (null: empty), an array
    of spans for each base kind and `spans` with all spans by start, then kind.
    Starts and ends count code points, ends exclusive. Entropy adds no span that
    overlaps one of a pattern. A text without secrets has empty arrays. Repeated
    rows are each scanned.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    frame = docs.select(row.alias("row"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    for kind in BASE_KINDS:
        frame = _with_spans(frame, *kind)
    frame = _with_spans(frame, "entropy", CANDIDATE, 0, WINDOW)
    frame = frame.withColumn("entropy", F.filter("entropy", lambda s: _is_secret(s["value"])))
    frame = frame.withColumn("spans", F.array_sort(F.concat(*KINDS)))

    def is_base(span: Column) -> Column:
        return span["kind"] < len(BASE_KINDS)

    ends = F.transform("spans", lambda s: F.when(is_base(s), s["end"]).otherwise(0))
    starts = F.reverse(F.transform("spans", lambda s: F.when(is_base(s), s["start"]).otherwise(2**31 - 1)))
    frame = frame.withColumn("base_end", _running(ends, F.greatest)).withColumn("base_start", F.reverse(_running(starts, F.least)))
    apart = F.filter(
        "spans", lambda s, i: is_base(s) | ((F.get("base_end", i) <= s["start"]) & (F.get("base_start", i) >= s["end"]))
    )
    return frame.withColumn("spans", apart).drop("entropy", "base_end", "base_start")


def span_list(spans: Column) -> Column:
    """Spans as text, `kind:start:end` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked_documents(docs: DataFrame, text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """`docs` with every secret in the text replaced by the mask; all else stays as it is."""
    frame = with_secrets(docs, text_column).withColumn("reach", _running(F.col("spans")["end"], F.greatest))

    def before(span: Column, i: Column) -> Column:
        """The text between the spans so far and this one; null where they overlap."""
        begin = F.when(i > 0, F.get("reach", i - 1)).otherwise(0)
        return F.when(span["start"] >= begin, F.col("text").substr(begin + 1, span["start"] - begin))

    rest = F.col("text").substr(F.element_at("reach", -1) + 1, F.length("text"))
    parts = F.concat(F.filter(F.transform("spans", before), lambda part: part.isNotNull()), F.array(rest))
    text = F.when(F.size("spans") > 0, F.array_join(parts, mask)).otherwise(F.col("row")[text_column])
    return frame.select(*(text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))
