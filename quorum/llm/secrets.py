"""Secret scan with linking of credentials that come in several parts.

Access identifiers, assignments such as ``token = ...`` and long hexadecimal numbers are reported wherever
they stand. A bare 40-character key or the address of a service proves nothing alone. Such weak candidates
are reported only if the parts that complete them stand within the same scope, a distance in
characters. Positions count code points from 0, and ends are exclusive. All work is done by SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.session import write_and_reread

#: Each kind of span, in order: its pattern, and the group that must have a least length.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "key": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[g-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"(?<![A-Za-z0-9.-])(?:https?://[A-Za-z0-9.-]+(?::[0-9]+)?|[a-z0-9-]+(?:\.[a-z0-9-]+)*\.amazonaws\.com)",
}
BASE = ("assign", "access", "hex")
LEAST_VALUE = 6
SCOPE = 400
SPAN = "struct<start:int,rank:int,end:int,kind:string>"
#: Long lists are worked off in chunks of so many items: adding to a list copies it, which must not grow with the square.
CHUNK = 256


def _chunked(items: str) -> str:
    """SQL: an array cut into arrays of at most ``CHUNK`` items."""
    return f"transform(sequence(0, (size({items}) - 1) div {CHUNK}), c -> slice({items}, c * {CHUNK} + 1, {CHUNK}))"


def _literal(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _spans(kind: str) -> Column:
    """The matches of one kind, as an array of spans.

    Splitting by a pattern gives the text between the matches, so lengths add up to positions. Matches are
    taken from left to right without overlap; an assignment with a short value is dropped afterwards.
    """
    pattern, rank = _literal(PATTERNS[kind]), list(PATTERNS).index(kind)
    kept = f"length(regexp_extract(x.m, {pattern}, 2)) >= {LEAST_VALUE}" if kind == "assign" else "true"
    pieces = f"""zip_with(regexp_extract_all(text, {pattern}, 0), split(text, {pattern}, -1),
                            (m, gap) -> named_struct('m', m, 'gap', length(gap), 'size', length(gap) + coalesce(length(m), 0)))"""
    return F.expr(f"""
        CASE WHEN text RLIKE {pattern} THEN
          transform(transform(array({pieces}), p -> {_chunked('p')}), chunks -> flatten(zip_with(chunks,
            aggregate(chunks, array(0), (a, chunk) -> concat(a, array(element_at(a, -1) + aggregate(chunk, 0, (n, x) -> n + x.size)))),
            (chunk, at) -> CASE WHEN chunk IS NULL THEN cast(array() AS array<{SPAN}>) ELSE
              aggregate(chunk, named_struct('at', at, 'found', cast(array() AS array<{SPAN}>)),
                (a, x) -> named_struct('at', a.at + x.size, 'found',
                  CASE WHEN x.m IS NOT NULL AND {kept} THEN concat(a.found, array(named_struct(
                    'start', a.at + x.gap, 'rank', {rank}, 'end', a.at + x.size, 'kind', '{kind}')))
                  ELSE a.found END),
                a -> a.found) END)))[0]
        ELSE cast(array() AS array<{SPAN}>) END""")


def linked_parts(found: DataFrame) -> DataFrame:
    """``row`` and ``linked``: the weak candidates that are complete, for rows (row, spans).

    A key needs an access identifier within the scope. An endpoint needs an access identifier and a key. Each part meets the parts of its own and the neighbouring stretches of the text, so no
    group holds more than what stands close together.
    """
    parts = (found.where(F.exists("spans", lambda s: s.kind.isin("key", "endpoint"))).select("row", F.explode("spans").alias("s"))
             .select("row", "s", F.expr(f"s.start div {SCOPE}").alias("stretch")))
    weak = parts.where("s.kind IN ('key', 'endpoint')").select("row", "s", F.explode(F.expr("array(stretch - 1, stretch, stretch + 1)")).alias("stretch"))
    strong = (parts.where("s.kind IN ('access', 'key')")
              .groupBy("row", "stretch", F.col("s.kind").alias("part")).agg(F.sort_array(F.collect_set("s.start")).alias("starts")))
    near = (weak.join(strong, ["row", "stretch"])
            .where(F.exists("starts", lambda at: F.abs(at - F.col("s.start")) <= SCOPE)).groupBy("row", "s")
            .agg(*(F.max(F.col("part") == part).alias(part) for part in ("access", "key"))))
    complete = near.where("access AND (key OR s.kind = 'key')")
    return complete.groupBy("row").agg(F.collect_list("s").alias("linked"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row; both hold spans ordered by start, then kind.

    ``base`` has the assignments, access identifiers and hexadecimal numbers, ``spans`` also the linked keys and
    endpoints. Null and empty texts have none. Rows with the same id and text have the same spans, and each is
    returned. Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    found = write_and_reread(texts.select("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row"),
                                          F.array_sort(F.concat(*map(_spans, PATTERNS))).alias("spans")), "secret-spans")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE))
    return (found.join(linked_parts(found), "row", "left")
            .select("doc_id", base.alias("base"),
                    F.array_sort(F.concat(base, F.coalesce("linked", F.expr(f"cast(array() AS array<{SPAN}>)")))).alias("spans")))


def listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return (find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", *map(count, BASE), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")))


def mask_secrets(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with each secret in their texts replaced by its kind in brackets.

    Secrets that overlap are replaced as one, by the first one's kind. Null texts stay null, and repeated rows are masked
    alike. A column ``n_chars`` is brought up to date.
    """
    found = find_secrets(docs.select("doc_id", "text")).where("size(spans) > 0").select("doc_id", "spans").dropDuplicates(["doc_id"])
    # Each chunk of spans is masked in its own stretch of the text, which starts where the spans before it end.
    masked = F.expr(f"""transform(transform(array(spans), p -> {_chunked('p')}), chunks -> transform(
        array(aggregate(chunks, array(0), (a, chunk) -> concat(a, array(greatest(element_at(a, -1), array_max(transform(chunk, s -> s.end))))))),
        ends -> concat(
          array_join(zip_with(chunks, ends, (chunk, start) -> CASE WHEN chunk IS NOT NULL THEN
            transform(array(substring(text, start + 1, array_max(transform(chunk, s -> s.end)) - start)), stretch ->
              aggregate(chunk, named_struct('at', start, 'out', ''),
                (a, s) -> named_struct('at', greatest(a.at, s.end), 'out', CASE WHEN s.start < a.at THEN a.out
                  ELSE concat(a.out, substring(stretch, a.at - start + 1, s.start - a.at), '[', s.kind, ']') END),
                a -> a.out))[0] END), ''),
          substring(text, element_at(ends, -1) + 1)))[0])[0]""")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked)
    out = docs.join(found, "doc_id", "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        out = out.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
