"""Secrets in texts, with weak candidates confirmed by their other half.

Three kinds are secrets on their own: assignments to a name like "password",
access key ids, and long hexadecimal strings. Others mean little alone: a "user="
assignment identifies, a bare 40-character key is a secret, and an address is an
endpoint. They are reported only near a part of another role, which may itself be
weak, or near an access key id or an assigned secret. "Near" means that the starts
are at most REACH code points apart.

Everything runs as column expressions. The interval join is a window over each
text's parts in order of their starts, so a text full of parts makes no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REACH = 200
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, role. The order is that of kinds that start together; the first STRONG are secrets on their own.
KINDS = [
    ("assign", ASSIGN, "secret"),
    ("access", "AKIA[A-Z0-9]{12,}", "identifier"),
    ("hex", "[0-9a-f]{32,}", None),
    ("user", r"(?i)(?:user(?:name)?|login|client_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.@=-]{3,}", "identifier"),
    ("key", r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[0-9])[A-Za-z0-9+/]{40}(?!\.?[A-Za-z0-9+/=_-])", "secret"),
    ("endpoint", r"""(?i)(?:https?|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|s3a?)://[^\x00-\x20"'<>]+""", "endpoint"),
]
STRONG = 3
MASK = "[secret]"


PART = "array<struct<number:int,gap:int,length:int,gap_bytes:int,bytes:int,counts:boolean,string:string>>"


def matches(text: Column, number: int) -> Column:
    """Matches of one kind, each with the length of the text since the one before it, in
    code points and in bytes. That text comes from splitting at the matches."""
    kind, pattern, _ = KINDS[number]
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    long_enough = (lambda x: F.length(F.regexp_extract(x, pattern, 2)) >= 8) if kind == "assign" else (lambda x: F.lit(True))
    every = F.transform(F.filter(found, lambda x: x["match"].isNotNull()), lambda x: F.struct(
        F.lit(number).alias("number"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"),
        F.octet_length(x["gap"]).alias("gap_bytes"), F.octet_length(x["match"]).alias("bytes"), long_enough(x["match"]).alias("counts"), x["match"].alias("string")))
    return F.coalesce(F.when(text.rlike(pattern), every), F.array().cast(PART))


def found_secrets(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """Rows (doc, secrets): a struct of the columns ``keep``, and the secrets by start, as
    :func:`find_secrets` has them. Each secret also tells its bytes, from ``at`` to
    ``upto``, and where the text before it begins that no earlier secret covers (``free``)."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    parts = F.concat(*(matches(text, i) for i in range(len(KINDS))))
    # One row for the document, in front, and one for each match. Only the first holds the document, so that
    # its text isn't copied for each match.
    doc = F.struct(*(F.col(f"`{c}`") for c in keep))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), doc.alias("doc"), parts.alias("parts"))
    none = F.lit(None).cast(rows.schema["doc"].dataType)
    own = F.array(F.struct(F.lit(-1), F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(True), F.lit(None).cast("string"))).cast(PART)
    every = F.concat(F.transform(own, lambda p: F.struct(F.col("doc"), p.alias("p"))), F.transform("parts", lambda p: F.struct(none.alias("doc"), p.alias("p"))))
    rows = rows.select("row", F.posexplode(every).alias("n", "x")).select("row", "x.doc", "n", "x.p.*")
    # Lengths add up to positions.
    upto = Window.partitionBy("row", "number").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"end": F.sum(F.col("gap") + F.col("length")).over(upto).cast("int"), "upto": F.sum(F.col("gap_bytes") + F.col("bytes")).over(upto).cast("int")})
    rows = rows.where("counts").withColumns({"start": F.when(F.col("number") < 0, -1).otherwise(F.col("end") - F.col("length")), "at": F.col("upto") - F.col("bytes")})

    role = F.get(F.array(*(F.lit(r) for _, _, r in KINDS)), F.col("number"))
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-REACH, REACH)
    own_role, any_role = F.lit(0), F.lit(0)
    for r in ("identifier", "secret", "endpoint"):
        n = F.count(F.when((F.col("number") >= 0) & (role == r), 1)).over(near)
        own_role, any_role = F.when(role == r, n).otherwise(own_role), any_role + n
    strong = F.count(F.when(F.col("number").between(0, STRONG - 1) & role.isNotNull(), 1)).over(near)
    completed = (F.col("number") < STRONG) | (any_role > own_role) | (strong > 0)
    kind = F.get(F.array(*(F.lit(k) for k, _, _ in KINDS)), F.col("number"))
    linked = rows.withColumn("reported", F.when(F.col("number") >= 0, completed)).withColumn("kind", F.when(F.col("number") >= 0, kind))
    before = Window.partitionBy("row").orderBy("start", "number").rowsBetween(Window.unboundedPreceding, -1)
    linked = linked.withColumn("free", F.coalesce(F.max(F.when(F.col("reported"), F.col("upto"))).over(before), F.lit(0)))
    found = F.collect_list(F.when(F.col("reported"), F.struct("start", "number", "end", "kind", "string", "at", "upto", "free")))
    # A list skips nulls and so takes up the document once; other aggregates would copy it for each row.
    return linked.groupBy("row").agg(F.collect_list("doc").alias("docs"), F.array_sort(found).alias("secrets")).select(F.get("docs", F.lit(0)).alias("doc"), "secrets")


def find_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` (by default all) and
    ``secrets``: array of (start, number, end, kind, string, ...), sorted.

    Null and empty texts have none. Repeated rows are each reported. A column that is
    itself named ``secrets`` gives way. Work grows in proportion to a text's secrets."""
    keep = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    return found_secrets(docs, text_col, keep).select(*(F.col("doc").getField(c).alias(c) for c in keep), "secrets")


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the texts replaced by a mark; spans that
    overlap become one mark. All rows and columns stay, whatever their names."""
    found = found_secrets(docs, text_col, docs.columns)
    own = {c: F.col("doc").getField(c) for c in docs.columns}
    # The text before each secret and after the last one, as ranges of bytes, which need no search for their place.
    apart = F.transform(F.filter("secrets", lambda x: x["at"] >= x["free"]), lambda x: F.struct(x["free"].alias("start"), (x["at"] - x["free"]).alias("length")))
    rest = F.struct(F.array_max(F.transform("secrets", lambda x: x["upto"])).alias("start"), F.octet_length(own[text_col]).alias("length"))
    ranges = F.concat(apart, F.array(rest))
    # Inside an array, the text becomes bytes once and not once for each range.
    kept = F.transform(F.array(own[text_col].cast("binary")), lambda data: F.transform(ranges, lambda x: F.substring(data, x["start"] + 1, x["length"]).cast("string")))
    masked = F.when(F.size("secrets") > 0, F.array_join(F.flatten(kept), MASK)).otherwise(own[text_col])
    return found.select(*(masked.alias(c) if c == text_col else own[c].alias(c) for c in docs.columns))


def span_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_assign, n_access, n_hex, base_sha256, spans): counts of the
    kinds that stand alone, a digest of their places, and all spans as
    "kind:start:end", joined by commas."""
    def written(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    found = found_secrets(docs, text_col, [id_col])
    count = {k: F.size(F.filter("secrets", _is(k))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")}
    base = F.filter("secrets", lambda x: x["number"] < 3)
    return found.select(F.col("doc").getField(id_col).alias("doc_id"), *count.values(), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def _is(kind: str):
    return lambda x: x["kind"] == kind
