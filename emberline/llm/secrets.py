"""Find secrets in texts: known forms by pattern, random strings by a character model.

Two Markov models over characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long token whose
log-likelihood ratio between the two is high enough counts as random. The whole
search is DataFrame expressions over single rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, the group that holds the secret, and its least length.
KNOWN_FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
SAMPLE_TOKEN = r"[A-Za-z0-9+/_=-]{6,}"
SAMPLE_DOCUMENTS = 2_000
SAMPLE_STRINGS = 20_000
LEAST_RATIO = 14.0

# Digits count as one character and the other symbols as another; what is left
# lies between "-" and "z".
DIGITS_AND_SYMBOLS = ("0123456789+/_=-", "0000000000-----")
LOWEST, WIDTH = ord("-"), ord("z") - ord("-") + 1


def character_codes(token: Column) -> Column:
    return F.transform(F.split(F.translate(token, *DIGITS_AND_SYMBOLS), ""),
                       lambda c: F.ascii(c) - LOWEST)


def random_strings(spark: SparkSession, count: int = SAMPLE_STRINGS) -> DataFrame:
    """Generated random strings in base 64 and hexadecimal, as samples of secrets."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    return spark.range(count).select(
        F.when(F.col("id") % 4 == 0, F.substring(digest, 1, 40))
        .when(F.col("id") % 4 == 1, F.upper(F.substring(digest, 1, 40)))
        .otherwise(F.substring(F.base64(F.unhex(digest)), 1, 40)).alias("token"),
        F.lit(True).alias("random"))


def identifier_samples(documents: DataFrame, count: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Tokens of the ``count`` documents that come first by hash of ``doc_id``."""
    chosen = (documents.where("doc_id is not null").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(count))
    tokens = F.regexp_extract_all("text", F.lit(SAMPLE_TOKEN), F.lit(0))
    return (documents.join(F.broadcast(chosen), "doc_id", "left_semi")
            .select(F.explode(tokens).alias("token"), F.lit(False).alias("random"))
            .where(~F.col("token").rlike("[0-9a-f]{32}|[0-9]{12}")))


def train_character_models(samples: DataFrame) -> str:
    """Fit both Markov models to ``token``, ``random`` rows.

    Returns their log-likelihood ratio for each pair of neighbouring characters,
    in thousandths, comma-joined. Symbols join the words of long identifiers as
    well as parts of secrets, so pairs with one say nothing. Without samples every ratio is zero.
    """
    codes = samples.select("random", character_codes(F.col("token")).alias("codes")).where("size(codes) > 1")
    pairs = codes.select("random", F.explode(F.arrays_zip(
        F.expr("slice(codes, 1, size(codes) - 1)").alias("a"),
        F.expr("slice(codes, 2, size(codes) - 1)").alias("b"))).alias("pair"))
    counts = {(row.random, row.a, row.b): row["count"] for row in
              pairs.groupBy("random", "pair.a", "pair.b").count().collect()}
    logs = {}
    for kind in (True, False):
        for a in range(WIDTH):
            row = [counts.get((kind, a, b), 0) + 0.5 for b in range(WIDTH)]
            logs[kind, a] = [math.log(n / sum(row)) for n in row]
    return ",".join(str(round(1000 * (logs[True, a][b] - logs[False, a][b])) if a and b else 0)
                    for a in range(WIDTH) for b in range(WIDTH))


def log_ratio(token: Column, model: str) -> Column:
    """Log-likelihood ratio of a token, random string against ordinary identifier."""
    table = F.split(F.lit(model), ",").cast("array<int>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("bigint").alias("total"))
    step = F.aggregate(character_codes(token), start, lambda state, code: F.struct(
        code.alias("last"),
        (state["total"] + F.when(state["last"] < 0, 0).otherwise(
            F.get(table, state["last"] * WIDTH + code))).alias("total")))
    return step["total"] / 1000


def looks_random(model: str, least: float) -> Callable[[Column], Column]:
    return lambda token: log_ratio(token, model) >= least


def long_enough(pattern: str, group: int, shortest: int) -> Callable[[Column], Column]:
    return lambda match: F.char_length(F.regexp_extract(match, pattern, group)) >= shortest


def count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("bigint")


def located(found: Column, gaps: Column, kind: str, order: int, wanted: Column) -> Column:
    """Spans of the matches that are ``wanted``, from the text pieces between matches."""
    parts = F.arrays_zip(F.transform(gaps, F.char_length).alias("gap"),
                         F.transform(found, F.char_length).alias("size"), wanted.alias("wanted"))
    empty = F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"),
                        F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(part["wanted"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    out = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)
    return F.when(F.size(gaps) > 1, out["spans"]).otherwise(empty)


def find_secrets(documents: DataFrame, model: str, least: float = LEAST_RATIO) -> DataFrame:
    """Add ``secrets``, the spans of all secrets in ``text``, ordered by start, then kind.

    A span has ``start``, ``end`` (code points, end exclusive) and ``kind``:
    "assign", "access" and "hex" for the known forms, "random" for tokens of 20
    or more characters whose log-likelihood ratio is at least ``least``. Matches
    of one kind don't overlap; those of different kinds may. NULL and empty
    texts have none. An existing column ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [*KNOWN_FORMS, ("random", TOKEN, 0, 0)]
    rows = documents.withColumns({f"_gaps_{kind}": F.split(text, pattern, -1) for kind, pattern, _, _ in kinds})
    rows = rows.withColumns({f"_found_{kind}": F.when(F.size(f"_gaps_{kind}") > 1, F.regexp_extract_all(
        text, F.lit(pattern), F.lit(0))) for kind, pattern, _, _ in kinds})
    spans = []
    for order, (kind, pattern, group, shortest) in enumerate(kinds):
        found, gaps = F.col(f"_found_{kind}"), F.col(f"_gaps_{kind}")
        test = looks_random(model, least) if kind == "random" else long_enough(pattern, group, shortest)
        wanted = F.transform(found, test)
        spans.append(located(found, gaps, kind, order, wanted))
    helpers = [f"_{part}_{kind}" for part in ("gaps", "found") for kind, *_ in kinds]
    return rows.withColumn("secrets", F.array_sort(F.concat(*spans))).drop(*helpers)


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame, model: str) -> DataFrame:
    """One row per document: counts per known form, a digest of their spans, and all spans."""
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return find_secrets(documents.select("doc_id", "text"), model).select(
        "doc_id",
        *(count_of(kind).alias(f"n_{kind}") for kind, *_ in KNOWN_FORMS),
        F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def redact_secrets(documents: DataFrame, model: str, mark: str = "[secret]") -> DataFrame:
    """Replace each secret in ``text`` by ``mark``; overlapping ones become one.

    Texts without secrets, NULL among them, stay as they are.
    """
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(gap, F.lit(mark))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.coalesce(parts, state["parts"]).alias("parts"))

    pieces = F.aggregate("secrets", start, cut)
    rest = F.substring(text, pieces["at"] + 1, F.char_length(text))
    return find_secrets(documents, model).withColumn(
        "text", F.when(F.size("secrets") > 0, F.concat(F.array_join(pieces["parts"], ""), rest))
        .otherwise(text)).drop("secrets")
