"""Secrets in a corpus, and who else has them.

Patterns find password assignments, access keys and long hexadecimal strings
in every text.  A secret that many owners publish is an example copied from
documentation; one that only a few owners have may be live.  So every found
value is counted over the whole corpus by distinct repositories and owners.
Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.scratch import Scratch

#: Pattern of each kind, the group that holds the secret, and its least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: A value that at least this many owners have is a copied example.
EXAMPLE_OWNERS = 5
MASK = "[SECRET]"


def _spans(text: Column, kind: str) -> Column:
    """(start, end, kind, value) of each match, in code points; the gaps between matches give the positions."""
    pattern, group, least = KINDS[kind]
    order = F.lit(list(KINDS).index(kind))
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,rank:int,kind:string,value:string>>")
    start = lambda done, s: done["at"] + F.length(s["gap"])
    grown = lambda done, s: F.struct(
        (start(done, s) + F.length(s["whole"])).alias("at"),
        F.when(
            F.length(s["value"]) >= least,
            F.concat(
                done["found"],
                F.array(F.struct(start(done, s).alias("start"), (start(done, s) + F.length(s["whole"])).alias("end"), order.alias("rank"), F.lit(kind).alias("kind"), s["value"].alias("value"))),
            ),
        ).otherwise(done["found"]).alias("found"),
    )
    matches = F.filter(steps, lambda s: s["whole"].isNotNull())
    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("found")), grown, lambda done: done["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def found_secrets(text: Column) -> Column:
    """All spans of a text by start, then kind; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(text, kind) for kind in KINDS]))


def ownership(found: DataFrame) -> DataFrame:
    """(secret, repositories, owners): in how many places each value of ``found`` (secrets, repository, owner) occurs."""
    values = found.select(F.explode("secrets.value").alias("value"), "repository", "owner")
    places = values.select(F.sha2("value", 256).alias("secret"), "repository", "owner").distinct()
    return places.groupBy("secret").agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))


def scan_secrets(documents: DataFrame, repository: str = "source") -> DataFrame:
    """One row per document with its secrets and how widely each is shared.

    ``repository`` names the column a text was collected from, as
    "owner/name" or just "owner".  Returns number (of the row), doc_id, version
    (a hash of the text), secrets (start, end, rank, kind, value), and for each
    value in ``shared`` the secret's digest, repositories, owners and whether it
    looks ``live``.  NULL and empty texts have no secrets; a NULL repository is
    nobody's.  Repeated rows are listed each, and count as one place.
    """
    scratch = Scratch(documents.sparkSession, "secrets")
    source = F.col(repository).cast("string")
    found = scratch.store(
        documents.select(
            F.monotonically_increasing_id().alias("number"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("version"),
            source.alias("repository"),
            F.split(source, "/")[0].alias("owner"),
            found_secrets(F.col("text").cast("string")).alias("secrets"),
        ),
        "found",
    )
    each = found.select("number", F.explode("secrets.value").alias("value")).withColumn("secret", F.sha2("value", 256))
    # Stored first, so that Spark can split a secret that very many documents have.
    owned = scratch.store(ownership(found), "owned")
    known = each.join(owned, "secret").withColumn("live", F.col("owners") < EXAMPLE_OWNERS)
    shared = known.groupBy("number").agg(F.collect_list(F.struct("secret", "value", "repositories", "owners", "live")).alias("shared"))
    return found.drop("repository", "owner").join(shared, "number", "left")


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts by kind, spans and their digest, and how many secrets look live or are copied examples."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    verdicts = lambda live: F.coalesce(F.size(F.filter("shared", lambda s: s["live"] == live)), F.lit(0)).cast("long")
    return scan_secrets(documents).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.col("secrets")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        verdicts(True).alias("n_live"), verdicts(False).alias("n_examples"),
    )


def mask_live_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every live-looking secret replaced by a mark; copied examples and all else stay."""
    live = scan_secrets(documents).select("doc_id", "version", F.explode("shared").alias("s")).where("s.live")
    values = live.groupBy("doc_id", "version").agg(F.collect_set("s.value").alias("values"))
    longest = F.sort_array(F.transform("values", lambda v: F.struct(F.length(v).alias("n"), v.alias("v"))), asc=False)
    values = values.select("doc_id", "version", longest.alias("secrets"))
    # The row travels as one column, so its columns may have any names.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    text = F.col("row.text")
    met = rows.join(values.hint("merge"), F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("version")), "left")
    masked = F.aggregate("secrets", text, lambda text, s: F.replace(text, s["v"], F.lit(MASK)))
    text = F.when(F.col("secrets").isNull(), text).otherwise(masked)
    return met.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
