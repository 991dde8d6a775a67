"""Finds personal data, and the terms that would still give it away.

Addresses and numbers are found by pattern. Then the corpus tells which terms
disclose them: a term does if knowing it leaves little doubt about a value that
stands in the same texts. Such terms are hidden wherever they occur, also in texts
without the value, since blanking the value alone would leave them pointing at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpoint_dir

_LOCAL = "[A-Za-z0-9._%+-]"
#: A match starts where a run of its characters starts or where the last match ended, which keeps long runs linear.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
#: Any text with personal data matches this.
POSSIBLE = r"@|\+[0-9]|[0-9]\.[0-9]++\.[0-9]++\.[0-9]|[0-9](?:[\x20-]?[0-9]){12}"
#: A run of at least two letters.
TERM = r"(?<![\p{L}\p{M}\p{N}])\p{L}[\p{L}\p{M}]++(?!\p{N})"
#: Different texts that must hold term and value together, and the share of the value's information that the term may give.
MIN_TOGETHER, MAX_DISCLOSURE = 3, 0.9
#: Bytes of the longest list of terms or rows that every task holds; a longer one is joined by a shuffle.
SHORT_LIST = 1 << 24


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    parts = F.forall(F.split(match, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3)
    small = F.forall(F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    return (F.when(kind == "ip", parts & small)
            .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _found(rows: DataFrame, pattern: Column) -> DataFrame:
    """Every match of a pattern in the rows' texts: row, pos, match, and gap, the length of the text since the match before."""
    return (rows.select("row", F.regexp_extract_all("text", pattern, F.lit(0)).alias("_m"),
                        F.transform(F.split("text", pattern, -1), F.length).alias("_g"))
            .where(F.size("_m") > 0)
            .select("row", F.posexplode(F.arrays_zip("_m", "_g")))
            .where("col._m IS NOT NULL")
            .select("row", "pos", F.col("col._m").alias("match"), F.col("col._g").alias("gap")))


def _placed(found: DataFrame, keys: list[str]) -> DataFrame:
    """Adds start and end (exclusive) in code points."""
    so_far = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return found.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))


def _terms(text: Column) -> Column:
    """The distinct terms of a text, without those that only stand inside its e-mail addresses."""
    outside = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(outside, F.lit(TERM), F.lit(0)))


def _listed_only(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in the list."""
    keys = listed.select(key).distinct().checkpoint()
    size = keys.agg(F.coalesce(F.sum(F.octet_length(F.col(key).cast("string")) + 16), F.lit(0))).first()[0]
    return rows.join(F.broadcast(keys) if size <= SHORT_LIST else keys, key, "left_semi")


def disclosing_terms(rows: DataFrame, base: DataFrame) -> DataFrame:
    """Terms (lower case, some more than once) that give away too much of some value in ``base`` (row, match).

    The disclosure is the pointwise mutual information of term and value, counted over
    whole texts, as a share of the value's own information; it is 1 if the term occurs
    only with the value. Copies of one text do not make a term and a value a pair.
    """
    first = (rows.where("possible").groupBy(F.md5("text").alias("print")).agg(F.min("row").alias("row"))
             .select("row", F.lit(1).alias("first")))
    held = base.select("row", F.lower("match").alias("value")).distinct().join(first, "row", "left").checkpoint()
    values = (held.groupBy("value").agg(F.count("*").alias("with_value"), F.count("first").alias("texts"))
              .where(F.col("texts") >= MIN_TOGETHER).drop("texts").checkpoint())
    lower = F.explode(_terms(F.lower("text"))).alias("term")
    own = (held.join(values.select("value"), "value").groupBy("row", "first")
           .agg(F.collect_list("value").alias("values")).checkpoint())
    together = (_listed_only(rows.where("possible").select("row", "text"), own, "row").join(own, "row").select("first", "values", lower)
                .select("first", "term", F.explode("values").alias("value"))
                .groupBy("term", "value").agg(F.count("*").alias("both"), F.count("first").alias("texts"))
                .where(F.col("texts") >= MIN_TOGETHER).checkpoint())
    counts = (_listed_only(rows.select(lower), together, "term")
              .groupBy("term").agg(F.count("*").alias("with_term")))
    total = float(rows.count())
    shared = F.log(F.col("both") * total / (F.col("with_term") * F.col("with_value")))
    return (together.join(counts, "term").join(values, "value")
            .where(shared > MAX_DISCLOSURE * F.log((total + 1) / F.col("with_value"))).select("term"))


def personal_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents (row, doc_id, text, possible), and all spans in them (row, kind, start, end).

    Spans of one kind do not overlap; those of different kinds may. No term starts inside an e-mail address.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(POSSIBLE), F.lit(False)).alias("possible"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    found = None
    for kind, pattern in PATTERNS.items():
        part = _found(rows.where("possible"), F.lit(pattern)).withColumn("kind", F.lit(kind))
        found = part if found is None else found.unionByName(part)
    base = _placed(found, ["row", "kind"]).where(_valid(F.col("kind"), F.col("match"))).checkpoint()

    # Each text is searched for its own disclosing terms; addresses are matched too, to pass over the terms in them.
    words = rows.select("row", F.explode(_terms(F.col("text"))).alias("word")).withColumn("term", F.lower("word"))
    own = (_listed_only(words, disclosing_terms(rows, base), "term")
           .groupBy("row").agg(F.array_join(F.collect_list("word"), "|").alias("words")).checkpoint())
    pattern = F.concat(F.lit(PATTERNS["email"] + r"|(?<![\p{L}\p{M}\p{N}])(?:"), "words", F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    terms = _placed(_found(_listed_only(rows, own, "row").join(own, "row"), pattern), ["row"]).where("NOT contains(match, '@')")
    return rows, base.select("row", "kind", "start", "end").union(terms.select("row", F.lit("term"), "start", "end"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number(kind: int) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def span_report(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_email, n_ip, n_card, n_phone, n_term, base_sha256 and spans.

    spans lists kind:start:end by kind, then start; base_sha256 is the digest of
    that list without terms. A null text has no spans.
    """
    rows, spans = personal_spans(docs)
    number = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int")
    lists = (spans.select("row", F.struct(number.alias("kind"), "start", "end").alias("span"))
             .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("found")))
    found = F.coalesce("found", F.array().cast(lists.schema["found"].dataType))
    return rows.select("row", "doc_id").join(lists, "row", "left").select("doc_id", found.alias("found")).select(
        "doc_id", *[_number(k + 1).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.sha2(_listed(F.filter("found", lambda s: s["kind"] < len(KINDS))), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """doc_id and text of every row, each span replaced by its kind, such as ``[email]``; a term becomes ``[...]``.

    Of overlapping spans the one that starts first, then the longest, names the gap.
    """
    rows, spans = personal_spans(docs)
    order = Window.partitionBy("row").orderBy("start", F.desc("end"))
    spans = (spans.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
             .where(F.col("end") > F.col("from")).withColumn("inside", F.col("from") > F.col("start")))
    pieces = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("from", "end", "kind", "inside"))).alias("s"))
    label = lambda s: F.when(s["inside"], "").when(s["kind"] == "term", "[...]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    before = lambda s, i: F.when(i == 0, 0).otherwise(F.element_at("s", F.greatest(i, F.lit(1)))["end"])
    hidden = F.concat(F.array_join(F.transform("s", lambda s, i: F.concat(
        F.substring(F.col("text"), before(s, i).cast("int") + 1, (s["from"] - before(s, i)).cast("int")), label(s))), ""),
        F.substring(F.col("text"), F.element_at("s", -1)["end"].cast("int") + 1, F.length("text")))
    return rows.join(pieces, "row", "left").select("doc_id", F.coalesce(hidden, "text").alias("text"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole documents table."""
    return span_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
