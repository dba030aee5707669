"""URL filter: host and path rules found for every page by one sorted sweep.

A URL's canonical key is its host with the labels reversed, then its path, so that a rule covers one
interval of keys. Rules and URLs are sorted together. A rule opens where its interval starts and
closes where it ends; as intervals nest, the rule that applies at a key is the last one opened at the
current height of the stack of open rules, which two window functions find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainfold.llm.texts import read_table

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

#: DuckDB SQL for the verdicts of ``RULES`` over a view named ``pages``.
VERDICTS_SQL = r"""
with rules(rule_host, rule_path, verdict) as (
    values ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts as (
    select page_id,
           translate(regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
           regexp_extract(coalesce(url, ''), '(?s)^.*?://[^/?#]*([^?#]*)', 1) as path
    from pages
), ranked as (
    select page_id, host, path, rule_host || rule_path as rule, verdict,
           row_number() over (partition by page_id order by length(rule_host) desc nulls last, length(rule_path) desc) as place
    from parts left join rules
      on (host = rule_host or host like '%.' || rule_host) and starts_with(path, rule_path)
)
select page_id, host, path, rule, coalesce(verdict, 'allow') as verdict from ranked where place = 1
"""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
OPENS, ASKS, CLOSES = 0, 1, 2


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", slice_rows: int = 1_000_000) -> DataFrame:
    """Host, path, rule and verdict of every page.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains where the page's
    path starts with the rule's; the rule of the longest host wins, then that of the longest path, and
    of two equal rules the one that blocks. Pages without a fitting rule get ``default``. Null urls and
    urls without ``://`` have an empty host and path. Repeated rows are all returned; columns other
    than page_id and url are ignored, and so are rules with a null.

    Pages are dealt evenly to slices of about ``slice_rows``, each with a copy of the rules, so a host
    that holds most pages takes no longer than others.
    """
    url = F.coalesce("url", F.lit(""))
    same = pages.select(F.col("page_id"), F.col("url")).groupBy("page_id", "url").agg(F.count("*").alias("copies"))
    slices = max(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), pages.count() // slice_rows)
    parts = same.select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(slices)).alias("slice"),
        "page_id",
        "copies",
        F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1).alias("path"),
        F.col("url"),
    )
    # One question for the host and one for each parent domain.
    labels = F.split("host", r"\.")
    asked = parts.select(
        "slice", F.struct("page_id", "url", "host", "path", "copies").alias("page"), F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.slice(F.reverse(labels), 1, n))).alias("suffix")
    ).select("slice", F.concat(F.concat_ws(".", "suffix"), "page.path").cast("binary").alias("key"), F.lit(ASKS).alias("kind"), "page", F.lit(None).cast("struct<host_length:int,path_length:int,rule:string,verdict:string>").alias("found"))
    known = (
        rules.where("host is not null and path is not null and verdict is not null")
        .groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.concat(F.concat_ws(".", F.reverse(F.split("host", r"\."))), "path").cast("binary").alias("key"), F.struct(F.length("host").alias("host_length"), F.length("path").alias("path_length"), F.concat("host", "path").alias("rule"), "verdict").alias("found"))
    )
    # No UTF-8 text holds the byte FF, so it ends an interval after every key that starts with the rule's.
    ends = F.array(F.struct(F.col("key"), F.lit(OPENS).alias("kind")), F.struct(F.concat("key", F.unhex(F.lit("FF"))).alias("key"), F.lit(CLOSES).alias("kind")))
    every_slice = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))).alias("slice")
    edges = known.select("found", F.explode(ends).alias("edge")).select(every_slice, "edge.key", "edge.kind", "found")
    events = asked.unionByName(edges.withColumn("page", F.lit(None).cast(asked.schema["page"].dataType)))
    step = F.when(F.col("kind") == OPENS, 1).when(F.col("kind") == CLOSES, -1).otherwise(0)
    sweep = Window.partitionBy("slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("slice", "height").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    top = F.last(F.when(F.col("kind") == OPENS, F.col("found")), ignorenulls=True).over(level)
    answered = events.withColumn("height", F.sum(step).over(sweep)).withColumn("top", F.when(F.col("height") > 0, top)).where(F.col("kind") == ASKS)
    best = answered.groupBy("slice", "page").agg(F.max("top").alias("top"))
    return best.select(
        "page.page_id", "page.host", "page.path", "top.rule", F.coalesce("top.verdict", F.lit(default)).alias("verdict"), F.explode(F.sequence(F.lit(1), F.col("page.copies"))).alias("copy")
    ).drop("copy")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the standing host and path rules for every page."""
    rows = [F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return filter_urls(read_table(spark, data_dir, "pages"), rules)
