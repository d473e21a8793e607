"""Secret scanning that links the parts of a credential: access identifier, secret key and endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import materialize
from sparkmine.sources.tables import read_table

# kind: pattern, group that holds the secret, least length of that group.  A match that is too short still uses up its text.
CERTAIN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Parts that prove nothing alone: a random-looking key, and an address to log in to.  A key after a name that "assign" knows is certain already.
WEAK = {
    "key": (r"""(?<![A-Za-z0-9+/_-])(?<!(?i:password|passwd|secret|token|api_?key)["']?\x20{0,9}=)(?=[A-Za-z+/]*+[0-9])(?=[0-9a-z+/]*+[A-Z])[A-Za-z0-9+/]{30,}+={0,2}""", 0, 30),
    "endpoint": (r"(?i:https?|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://[^\x00-\x20\"'<>]+", 0, 8),
}
# Which kinds of certain finds make a weak part worth reporting when they stand in the same scope.
COMPLEMENTS = {"key": ["access"], "endpoint": ["access", "assign"]}
KINDS = [*CERTAIN, *WEAK]
SCOPE = 200

SPANS = "array<struct<start: int, kind: int, end: int>>"


def find_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Start and end, in code points, of every match whose ``group`` has at least ``least`` characters.

    What lies between the matches, from ``split``, and the matches themselves add up to all positions.
    """
    lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    secrets = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), 1, F.size(lengths))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin, end = state.at + part.gap, state.at + part.gap + part.length
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part.secret >= least, F.concat(state.found, F.array(span)))
                        .otherwise(state.found).alias("found"))

    parts = F.arrays_zip(gaps.alias("gap"), lengths.alias("length"), secrets.alias("secret"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s.found)).otherwise(start.found)


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """(``key``, certain, linked): all certain secrets of each text, and the weak parts that complete a credential.

    A weak part counts only if a certain find of a complementary kind stands at
    most ``scope`` characters from it.  Finds have a least length and do not overlap, so a part meets few others
    however many a text holds.  A null or empty text has no spans; every row of ``docs`` gives one row, repeated rows
    and rows without a key included; other columns are left behind.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), F.xxhash64(content).alias("text_hash"), content.alias("content"))
    certain = F.array_sort(F.concat(*[find_spans(F.col("content"), k, *p) for k, p in CERTAIN.items()]))
    rows = rows.withColumn("certain", certain)
    anchors = [KINDS.index(k) for k in ("access", "assign")]
    weak = F.when(F.exists("certain", lambda s: s.kind.isin(anchors)),
                  F.concat(*[find_spans(F.col("content"), k, *p) for k, p in WEAK.items()]))
    found = materialize(rows.select(key, "text_hash", "certain", weak.alias("weak")), "secret-parts")

    linkable = found.where(F.size("weak") > 0).dropDuplicates([key, "text_hash"])
    parts = linkable.select(key, "text_hash", F.explode("weak").alias("part")).withColumn(
        "block", F.floor(F.col("part.start") / scope))
    scopes = linkable.select(F.col(key).alias("other_key"), F.col("text_hash").alias("other_hash"),
                             F.explode("certain").alias("near"))
    # A part belongs to the block of its start; a scope is listed under every block it reaches into.
    scopes = scopes.withColumn("other_block", F.explode(F.sequence(
        F.floor((F.col("near.start") - scope) / scope), F.floor((F.col("near.end") + scope) / scope))))
    complementary = F.lit(False)
    for kind, others in COMPLEMENTS.items():
        complementary |= (F.col("part.kind") == KINDS.index(kind)) & F.col("near.kind").isin([KINDS.index(k) for k in others])
    overlap = (F.col("part.start") <= F.col("near.end") + scope) & (F.col("part.start") >= F.col("near.start") - scope)
    apart = (F.col("part.start") >= F.col("near.end")) | (F.col("part.end") <= F.col("near.start"))
    linked = (parts.join(scopes, F.col(key).eqNullSafe(F.col("other_key")) & (F.col("text_hash") == F.col("other_hash"))
                         & (F.col("block") == F.col("other_block")) & overlap & apart & complementary)
              .groupBy(F.col(key).alias("other_key"), F.col("text_hash").alias("other_hash"))
              .agg(F.array_sort(F.collect_set("part")).alias("linked")))
    return (found.join(linked, F.col(key).eqNullSafe(F.col("other_key")) & (F.col("text_hash") == F.col("other_hash")), "left")
            .select(key, "certain", F.coalesce("linked", F.array().cast(SPANS)).alias("linked")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined, by start."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each certain kind, and where all of them stand."""
    found = secret_spans(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, CERTAIN), F.sha2(span_list(F.col("certain")), 256).alias("base_sha256"),
                        span_list(F.array_sort(F.concat("certain", "linked"))).alias("spans"))
