"""URL filter: explicit rules first, then two character language models.

Addresses that a rule decides teach the models: one learns what accepted addresses
look like, the other rejected ones. Both are Markov models of variable order. The
chance of a character mixes what followed its four last characters with what
followed the last three, two, one and none, so a context that was never seen leaves
the word to shorter ones. An address that no rule covers goes by its mean log ratio
of the two models per character. The limit is set on labelled addresses that the
models have not seen.

Everything is DataFrame work on distinct addresses. Counts cover all labelled rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.durable import settled

#: Characters per n-gram: a character and the context before it.
ORDER = 5
#: How many sightings of a context weigh as much as what shorter contexts say.
SMOOTHING = 2.0
#: One in so many labelled addresses sets the limit instead of teaching the models.
CALIBRATION = 5
#: Stands before the first character and after the last one.
EDGE = "\x02"
CLASSES = ("allow", "block")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path, both empty for a null URL or one without ``://``."""
    mark = F.instr(url, "://")
    after = F.when(mark > 0, F.substr(url, mark + 3)).otherwise("")
    host = F.regexp_extract(after, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substr(after, F.length(host) + 1), r"\A[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is a host, which stands for its subdomains too, and the path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | F.endswith(host, F.lit("." + of_host))) & F.startswith(path, F.lit(slash + of_path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(addresses: DataFrame) -> DataFrame:
    """One row per character of each address, the closing edge included, with the context before it."""
    padded = F.concat(F.lit(EDGE * (ORDER - 1)), "address", F.lit(EDGE))
    starts = F.sequence(F.lit(1), F.length("address") + 1)
    return addresses.withColumn("padded", padded).withColumn("start", F.explode(starts)).withColumn(
        "gram", F.substr("padded", "start", F.lit(ORDER))).drop("padded", "start")


def learn_ratios(addresses: DataFrame) -> DataFrame:
    """``gram, ratio``: the log ratio of both models for every n-gram that occurs in any address.

    Expects ``address`` and how many rows of each class teach it, ``allow`` and ``block``.
    """
    counts = {ORDER: settled(_grams(addresses).groupBy("gram").agg(*(F.sum(c).alias(c) for c in CLASSES)))}
    for size in range(ORDER - 1, 0, -1):
        counts[size] = counts[size + 1].groupBy(F.substr("gram", F.lit(2)).alias("gram")).agg(
            *(F.sum(c).alias(c) for c in CLASSES))
    model = None
    for size in range(1, ORDER + 1):
        context = F.substr("gram", F.lit(1), F.lit(size - 1))
        totals = counts[size].groupBy(context.alias("context")).agg(*(F.sum(c).alias(f"all_{c}") for c in CLASSES))
        joined = counts[size].withColumn("context", context).join(totals, "context")
        if model is None:
            joined = joined.select("*", *(F.lit(1 / 256).alias(f"shorter_{c}") for c in CLASSES))
        else:
            joined = joined.withColumn("suffix", F.substr("gram", F.lit(2))).join(
                model.select(F.col("gram").alias("suffix"), *(F.col(f"p_{c}").alias(f"shorter_{c}") for c in CLASSES)), "suffix")
        chance = [((F.col(c) + SMOOTHING * F.col(f"shorter_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"p_{c}")
                  for c in CLASSES]
        model = joined.select("gram", *chance)
    return model.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def _limit(scored: DataFrame) -> float:
    """The score at which both classes of unseen labelled addresses are equally many deviations away; 0 if one is missing."""
    sides = {row.label: row for row in scored.where("label is not null and unseen").groupBy("label").agg(
        F.avg("score").alias("mean"), F.coalesce(F.stddev_pop("score"), F.lit(0.0)).alias("deviation")).collect()}
    if len(sides) < 2:
        return 0.0
    allow, block = sides["allow"], sides["block"]
    spread = allow.deviation + block.deviation
    share = allow.deviation / spread if spread else 0.5
    return allow.mean + (block.mean - allow.mean) * share


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score``: one row per input row.

    ``rules`` maps rules such as ``example.org/en/`` to ``allow`` or ``block``. The
    verdict is the matching rule's, else that of the language models. ``score`` is
    the mean log ratio per character, above 0 for what looks accepted. An address
    without host and path scores 0. Repeated rows stay, other columns are ignored,
    and an empty table gives an empty result.
    """
    host, path = url_parts(F.col(url_col).cast("string"))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("address", F.concat("host", "path"))
    label = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        label = F.when(F.col("rule") == rule, verdict).otherwise(label)
    addresses = settled(rows.groupBy("address", label.alias("label")).count().withColumn(
        "unseen", F.pmod(F.xxhash64("address"), F.lit(CALIBRATION)) == 0))
    teaches = {c: F.when((F.col("label") == c) & ~F.col("unseen"), F.col("count")).otherwise(0) for c in CLASSES}
    ratios = learn_ratios(addresses.select("address", *(t.alias(c) for c, t in teaches.items())))
    scores = _grams(addresses.where("address != ''").select("address")).join(ratios, "gram").groupBy("address").agg(
        F.avg("ratio").alias("score"))
    scored = settled(addresses.join(scores, "address", "left").select(
        "address", "label", "unseen", F.coalesce("score", F.lit(0.0)).alias("score")))
    verdict = F.coalesce("label", F.when(F.col("score") >= _limit(scored), "allow").otherwise("block"))
    return rows.join(scored, "address").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
