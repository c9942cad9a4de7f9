"""Allow and block rules for URLs: a host with its subdomains, and a path prefix.

A host written backwards (``www.example.net`` as ``net.example.www.``) starts
with the reversed form of every domain above it, so the hosts under a rule are
one interval of the sorted reversed hosts; likewise the paths under a path
prefix. Such intervals nest or lie apart. Sorted URLs and interval boundaries
are swept together: each boundary carries what holds behind it (the top of the
stack of open intervals), and a URL takes over the last boundary before it.

Two sweeps run over each URL in one shuffle: the first finds the deepest host
that rules name, the second the longest rule there that fits the path. Rules
of the domains above are inherited by the hosts below beforehand, on the rule
side, which is small next to the URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanheat.llm.common import ascii_lower, without

#: Separates the host from the path in a sort key; it occurs in neither.
MARK = "\x00"
#: Sorts behind every continuation of a UTF-8 prefix.
END = b"\xff"
#: Sweeps run side by side for each shuffle partition, to even out their sizes.
SWEEPS_PER_PARTITION = 4


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """Labels from last to first, each closed by a dot: ``a.org`` as ``org.a.``."""
    labels = F.reverse(F.split(host, r"\."))
    return F.when(host == "", "").otherwise(F.concat(F.array_join(labels, "."), F.lit(".")))


def _prefixes(text: Column) -> Column:
    """All prefixes of ``text``, from the empty one to itself."""
    return F.transform(F.sequence(F.lit(0), F.length(text)), lambda n: F.substring(text, F.lit(1), n))


def _key(*parts: Column) -> Column:
    return F.concat(*parts).cast("binary")


def _host_boundaries(hosts: DataFrame) -> DataFrame:
    """(host_key, deepest): where an interval of hosts opens or closes, and the deepest open one there."""
    above = (
        hosts.select("domain", F.explode(_prefixes(F.col("domain"))).alias("above"))
        .join(hosts.select(F.col("domain").alias("above")), "above")
        .where(F.col("above") != F.col("domain"))
        .groupBy("domain")
        .agg(F.max_by("above", F.length("above")).alias("outer"))
    )
    both = hosts.join(above, "domain", "left")
    opened = both.select(_key(F.col("domain")).alias("host_key"), F.struct("domain").alias("deepest"))
    closed = both.select(
        F.concat(_key(F.col("domain")), F.lit(END)).alias("host_key"), F.struct(F.col("outer").alias("domain")).alias("deepest")
    )
    return opened.unionByName(closed)


def _path_boundaries(rules: DataFrame, hosts: DataFrame) -> DataFrame:
    """(path_key, winner): the same for path prefixes below each host, with the longest rule that holds."""
    inherited = (
        hosts.select("domain", F.explode(_prefixes(F.col("domain"))).alias("above"))
        .join(rules.withColumnRenamed("domain", "above"), "above")
        .select("domain", "prefix", "best")
    )
    nodes = inherited.select("domain", "prefix").distinct()
    holding = (
        nodes.select("domain", "prefix", F.explode(_prefixes(F.col("prefix"))).alias("shorter"))
        .join(inherited.select("domain", F.col("prefix").alias("shorter"), "best"), ["domain", "shorter"])
        .groupBy("domain", "prefix")
        .agg(
            F.max("best").alias("inner"),
            F.max(F.when(F.col("shorter") != F.col("prefix"), F.col("best"))).alias("outer"),
        )
    )
    start = _key(F.col("domain"), F.lit(MARK), F.col("prefix"))
    opened = holding.select(start.alias("path_key"), F.struct(F.col("inner").alias("rule")).alias("winner"))
    closed = holding.select(F.concat(start, F.lit(END)).alias("path_key"), F.struct(F.col("outer").alias("rule")).alias("winner"))
    return opened.unionByName(closed)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action`` (text). A rule fits its host
    and all subdomains when the URL's path starts with the rule's path; the
    longest rule (host and path together, then the longer host) wins, and of
    equal rules the one whose action sorts last (block over allow). URLs that no
    rule fits get a null rule and the verdict ``default``.

    Null URLs and those without ``://`` have an empty host and path, which only
    a rule with an empty host fits. Every row of ``pages`` returns once, repeated
    rows too. Columns of ``pages`` named like an added column give way to it.
    An empty table of pages or rules is allowed; rules with nulls are ignored.
    """
    spark = pages.sparkSession
    given = (
        rules.where("host IS NOT NULL AND path IS NOT NULL AND action IS NOT NULL")
        .select(ascii_lower(F.col("host")).alias("host"), "path", "action")
        .select(
            reversed_host(F.col("host")).alias("domain"),
            F.col("path").alias("prefix"),
            F.struct(
                F.length(F.concat("host", "path")).alias("length"),
                F.length("host").alias("host_length"),
                F.col("action"),
                F.concat("host", "path").alias("text"),
            ).alias("best"),
        )
    )
    hosts = given.select("domain").distinct()
    sweeps = SWEEPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _host_boundaries(hosts).unionByName(_path_boundaries(given, hosts), allowMissingColumns=True)
    boundaries = boundaries.withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1)).cast("array<bigint>")))

    host, path = url_host(F.col(url)), url_path(F.col(url))
    points = pages.select(
        F.struct(*without(pages, "host", "path", "rule", "verdict"), host.alias("host"), path.alias("path")).alias("page"),
        F.pmod(F.monotonically_increasing_id(), F.lit(sweeps)).alias("sweep"),
        _key(reversed_host(host)).alias("host_key"),
    )
    events = points.unionByName(boundaries, allowMissingColumns=True)
    is_page = F.col("page").isNotNull()

    def last_before(what: str, key: str) -> Column:
        order = Window.partitionBy("sweep").orderBy(F.col(key), is_page)
        return F.last(what, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    placed = events.withColumn("domain", last_before("deepest", "host_key")["domain"]).withColumn(
        "path_key",
        F.when(is_page, _key(F.col("domain"), F.lit(MARK), F.col("page.path"))).otherwise(F.col("path_key")),
    )
    judged = placed.withColumn("best", last_before("winner", "path_key")["rule"]).where(is_page)
    fits = F.col("path_key").isNotNull()
    return judged.select(
        "page.*",
        F.when(fits, F.col("best.text")).alias("rule"),
        F.coalesce(F.when(fits, F.col("best.action")), F.lit(default)).alias("verdict"),
    )
