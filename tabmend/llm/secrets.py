"""Secrets in documents: credential patterns, and how widely each candidate value is owned across the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmend.llm.storage import small_side, stored
from tabmend.sources.tables import read_table

# Kind, pattern, group that holds the value, least length of that value. Matches of a kind never overlap.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    ("assign", ASSIGN, 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Other random-looking strings: long, with capitals, small letters and digits. They count only if one owner has them.
RANDOM = ("random", r"[A-Za-z0-9_-]{24,}", 0, 24)
KINDS = tuple(p[0] for p in (*PATTERNS, RANDOM))
# A value found with more owners, or in more repositories, than this is an example that people copy.
MAX_OWNERS = 1
MAX_REPOSITORIES = 20
PLACEHOLDER = "[redacted]"

# A value is common if it has more than one in COMMON_SHARE of all places, and more than COMMON_ROWS.
COMMON_SHARE = 4096
COMMON_ROWS = 256
# Texts are cut into blocks of so many characters, so that taking a part out of a long one costs little.
BLOCK_CHARS = 4096


def _matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """All matches of one pattern in order: characters since the match before, length, hash of the value, and whether it counts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))

    def described(m: Column) -> Column:
        counts = F.length(m["value"]) >= least
        if kind == len(KINDS) - 1:
            counts &= m["value"].rlike("[0-9]") & m["value"].rlike("[A-Z]") & m["value"].rlike("[a-z]")
        return F.struct(
            F.lit(kind).alias("kind"),
            F.length(m["between"]).cast("long").alias("gap"),
            F.length(m["found"]).cast("long").alias("length"),
            F.xxhash64(m["value"]).alias("value"),
            counts.alias("counts"),
        )

    zipped = F.arrays_zip(between.alias("between"), found.alias("found"), values.alias("value"))
    none = F.expr("cast(array() as array<struct<kind: int, gap: bigint, length: bigint, value: bigint, counts: boolean>>)")
    return F.when(text.rlike(pattern), F.transform(zipped, described)).otherwise(none)


def find_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """Find secrets in every whole text and tell copied examples from values that one owner has.

    Returns one row for each row of ``docs``: ``doc_id``; ``text_hash``; ``spans``, an array of
    (start, end exclusive, kind as an index of ``KINDS``) in code points, sorted; and
    ``n_live``, how many of them look live, which means that at most ``max_owners``
    owners and ``max_repositories`` repositories have their value. Matches of the credential patterns are always returned;
    other random-looking strings only if they look live. NULL and empty texts have no
    spans. A NULL owner counts as one owner. Other columns are ignored.

    Values are compared by hash over the whole corpus. Equal texts count as one text of one
    owner, so mirrors of a document don't make its secrets examples. Values are reduced to
    one row per value, owner and repository before they are counted, and the places of a
    widely copied value are never gathered. The texts are read once and never shuffled, and the
    work on a text grows with its length.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    patterns = (*PATTERNS, RANDOM)
    found = docs.select(
        F.col("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.col(repository_col).cast("string").alias("repository"),
        F.concat(*(_matches(text, i, *p[1:]) for i, p in enumerate(patterns))).alias("matches"),
    )
    found = stored(found, "secret-candidates")
    matches = found.where(F.size("matches") > 0).select("row", "text_hash", "owner", "repository", F.posexplode("matches"))
    matches = matches.select("row", "text_hash", "owner", "repository", "pos", "col.*")
    # The gaps and lengths up to a match add up to its end.
    so_far = Window.partitionBy("row", "kind").orderBy("pos")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    candidates = matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("counts")
    candidates = stored(candidates.drop("pos", "gap", "length", "counts"), "secret-places")
    first = F.min(F.struct("owner", "repository")).alias("place")
    texts = candidates.groupBy("value", "text_hash").agg(first, F.count("*").alias("rows"))
    places = texts.groupBy("value", "place").agg(F.sum("rows").alias("rows"))
    owned = places.groupBy("value", "place.owner").agg(F.count("*").alias("repositories"), F.sum("rows").alias("rows"))
    owners = owned.groupBy("value").agg(*[F.sum(c).alias(c) for c in ("repositories", "rows")], F.count("*").alias("owners"))
    is_live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    verdicts = owners.select("value", is_live.alias("live"), "rows")
    # Common values are few, so their verdicts go to the rows; the others meet theirs in a join.
    is_common = F.col("rows") > max(COMMON_ROWS, candidates.count() // COMMON_SHARE)
    common = F.broadcast(verdicts.where(is_common).select("value", F.col("live").alias("common")))
    tagged = candidates.select("row", "value", "start", "end", "kind").join(common, "value", "left")
    rare = verdicts.where(~is_common & F.col("live")).select("value", "live")
    judged = tagged.where("common IS NULL").drop("common").join(rare, "value", "left")
    judged = judged.unionByName(tagged.where("common IS NOT NULL").withColumnRenamed("common", "live"))
    wanted = judged.where((F.col("kind") < len(KINDS) - 1) | F.col("live"))
    by_row = wanted.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"), F.count_if("live").alias("n_live")
    )
    none = F.expr("cast(array() as array<struct<start: bigint, end: bigint, kind: int>>)")
    return found.join(by_row, "row", "left").select(
        "doc_id", "text_hash", F.coalesce("spans", none).alias("spans"), F.coalesce("n_live", F.lit(0).cast("long")).alias("n_live")
    )


def _part(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in blocks."""
    first, last = (F.floor(at / BLOCK_CHARS).cast("int") for at in (start, end))
    head = F.get(blocks, first).substr((start % BLOCK_CHARS + 1).cast("int"), F.least(end - start, F.lit(BLOCK_CHARS)).cast("int"))
    middle = F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    tail = F.get(blocks, last).substr(F.lit(1), (end % BLOCK_CHARS).cast("int"))
    return F.concat(F.coalesce(head, F.lit("")), F.when(last > first, F.concat(middle, F.coalesce(tail, F.lit("")))).otherwise(""))


def redact(text: Column, kept: Column, placeholder: str = PLACEHOLDER) -> Column:
    """The parts of ``text`` that ``kept`` (start, end exclusive) lists, in order, with a placeholder between them."""
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    # The blocks pass through an array of one element, so that the text is cut once and not for every part.
    joined = F.transform(F.array(blocks), lambda b: F.array_join(F.transform(kept, lambda k: _part(b, k["start"], k["end"])), placeholder))
    return joined[0]


def _kept_parts(found: DataFrame) -> DataFrame:
    """``_id, _hash`` of every text with spans, and the parts ``_kept`` between them; the last part ends beyond any text.

    Overlapping or touching spans leave no part between them.
    """
    spans = found.where(F.size("spans") > 0).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    spans = spans.agg(F.min("spans").alias("spans")).select("_id", "_hash", F.inline("spans"))
    before = Window.partitionBy("_id", "_hash").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("end").over(before)
    parts = spans.select("_id", "_hash", F.col("end").alias("_end"), F.col("start").alias("end"), reached.alias("start"))
    parts = parts.select("_id", "_hash", "_end", F.when(F.isnull("start") | (F.col("start") < F.col("end")), F.struct(F.coalesce("start", F.lit(0).cast("long")).alias("start"), "end")).alias("part"))
    last = F.struct(F.max("_end").alias("start"), F.lit(1 << 31).cast("long").alias("end"))
    return parts.groupBy("_id", "_hash").agg(F.array_append(F.sort_array(F.collect_list("part")), last).alias("_kept"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of ``find_secrets`` in ``text`` replaced, and ``n_chars`` brought up to date.

    Overlapping or touching spans become one placeholder. Rows without a secret, NULL and
    empty texts stay as they are. Rows meet their spans by id and a hash of
    the text, so repeated rows and NULL ids are treated like all others.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = small_side(stored(_kept_parts(find_secrets(docs)), "secret-free-parts"))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    joined = docs.join(parts, same, "left")
    clean = F.when(F.col("_kept").isNotNull(), redact(F.col("text"), F.col("_kept"))).otherwise(F.col("text"))
    joined = joined.withColumn("text", clean)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(F.col("_kept").isNotNull(), length).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def _count(spans: Column, kind: int) -> Column:
    """How many of ``spans`` are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    # By start, then kind.
    order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"])))
    found = found.withColumn("spans", order)
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id",
        *(_count(F.col("spans"), kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(PATTERNS)),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        "n_live",
    )
