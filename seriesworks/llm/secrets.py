"""Find credentials in texts, and link the parts of credentials that only mean something together.

Assignments of passwords and keys, cloud access ids and long hexadecimal strings are reported wherever
they stand. Logins, bare 40-character keys and endpoints are weak candidates: most are harmless. A
weak candidate is reported only if its complement starts within ``scope`` characters: a login or an
endpoint needs a secret, a bare key needs an identifier or an endpoint. The parts are matched by an
interval join on cells of ``scope`` characters, whose first and last part of each role suffice to
decide, so no pairs of parts are listed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm.storage import stored


@dataclass(frozen=True)
class Kind:
    """A kind of part: its pattern, the least length of a capturing group, its role, and its complements."""
    name: str
    pattern: str
    role: str
    group: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()


_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = (
    Kind("assign", "((?i:password|passwd|secret|token|api_?key))" + _ASSIGNED, "secret", group=2, least=6),
    Kind("access", "AKIA[A-Z0-9]{16,}", "identifier"),
    Kind("hex", "[0-9a-f]{24,}", "secret"),
    Kind("login", r"(?<![A-Za-z])((?i:username|user|login|client_?id|account))" + _ASSIGNED, "identifier", group=2,
         least=3, needs=("secret",)),
    Kind("key", r"(?<![A-Za-z0-9+/=])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
         "secret", needs=("identifier", "endpoint")),
    Kind("endpoint", r"[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+", "endpoint", needs=("secret",)),
)
SPAN = "array<struct<start:int,kind:int,end:int>>"


def spans_of(text: Column, number: int, kind: Kind) -> Column:
    """Start, kind and end (code points, end exclusive) of every match in a text."""
    pattern = F.lit(kind.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    held = F.regexp_extract_all(text, pattern, F.lit(kind.group))
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("match"), held.alias("held"))
    state = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        keep = F.length(part["held"]) >= kind.least
        return F.struct(end.alias("at"), F.when(keep, F.concat(so_far["spans"], F.array(span)))
                        .otherwise(so_far["spans"]).alias("spans"))

    spans = F.aggregate(parts, state, step, lambda s: s["spans"])
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array().cast(SPAN))


def linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak ``parts`` (row, span) that have a complement within ``scope`` characters."""
    role = F.element_at(F.array(*[F.lit(k.role) for k in KINDS]), F.col("span.kind") + 1)
    located = parts.withColumns({"role": role, "cell": F.floor(F.col("span.start") / scope)})
    cells = located.groupBy("row", "cell", "role").agg(F.min("span.start").alias("first"),
                                                       F.max("span.start").alias("last"))
    needs = F.element_at(F.array(*[F.array(*[F.lit(n) for n in k.needs]).cast("array<string>") for k in KINDS]),
                         F.col("span.kind") + 1)
    near = (located.select("row", "span", F.explode(needs).alias("role"), "cell")
            .select("row", "span", "role", F.explode(F.array(*[F.col("cell") + d for d in (-1, 0, 1)])).alias("cell")))
    # Within a cell all parts are close; of a neighbouring cell the nearest part is its first or last.
    start = F.col("span.start")
    close = (F.abs(F.col("first") - start) <= scope) | (F.abs(F.col("last") - start) <= scope)
    return near.join(cells, ["row", "cell", "role"]).where(close).select("row", "span").distinct()


def find_secrets(documents: DataFrame, scope: int = 200, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and its ``spans`` in order of start, then kind.

    Null and empty texts have no spans. Repeated rows are searched each; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    found = F.concat(*[spans_of(F.col("text"), i, k) for i, k in enumerate(KINDS)])
    scanned = stored(documents.select(F.monotonically_increasing_id().alias("row"),
                                      F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
                     .select("row", "doc_id", found.alias("spans")), "secret-parts")
    weak = [i for i, k in enumerate(KINDS) if k.needs]
    parts = scanned.select("row", F.explode("spans").alias("span"))
    kept = linked(parts, scope).groupBy("row").agg(F.collect_list("span").alias("kept"))
    strong = F.filter("spans", lambda s: ~s["kind"].isin(weak))
    return (scanned.join(kept, "row", "left")
            .select("doc_id", F.array_sort(F.concat(strong, F.coalesce("kept", F.array().cast(SPAN)))).alias("spans")))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
