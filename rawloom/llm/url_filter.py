"""URL filtering by rules and, where none fits, by character models of accepted and rejected URLs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawloom.llm.texts import let

#: Characters that the models tell apart; all digits count as 0 and all other characters as one.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_=&%+~:@"
_SYMBOLS = len(ALPHABET) + 1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both are empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def fitting_rule(host: Column, path: Column, rules: list[Rule], give: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits, else null."""
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
                   F.lit(getattr(r, give))) for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _codes(text: Column) -> Column:
    """Symbol numbers of a text's characters, after two for its start."""
    plain = F.translate(F.lower(text), "123456789", "000000000")
    chars = F.array_remove(F.split(plain, ""), "")
    return F.concat(F.array(F.lit(0), F.lit(0)), F.transform(chars, lambda c: F.instr(F.lit(ALPHABET), c)))


def _cells(codes: Column) -> Column:
    """For each character, the number of the three-symbol run that ends with it."""
    return let(codes, lambda c: F.transform(F.slice(c, F.lit(3), F.greatest(F.size(c) - 2, F.lit(0))),
                                            lambda x, i: (F.get(c, i) * _SYMBOLS + F.get(c, i + 1)) * _SYMBOLS + x))


def log_ratios(labelled: DataFrame, smoothing: float) -> Column:
    """A constant array: per three-symbol run, log2 of its last symbol's odds, accepted against rejected.

    ``labelled`` has ``cells`` and boolean ``accepted``. Each model mixes contexts of two, one
    and no symbols; ``smoothing`` is the weight of the next shorter context. The array has one
    entry per possible run, whatever the number of URLs.
    """
    n = _SYMBOLS
    seen = labelled.select("accepted", F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    at = F.col("id")
    grid = (labelled.sparkSession.range(n ** 3).join(seen, at == F.col("cell"), "left").na.fill(0, ["good", "bad"])
            .withColumns({"a": F.floor(at / (n * n)), "b": F.floor(at / n) % n, "c": at % n}))

    def chance(side: str) -> Column:
        def total(*keys: str) -> Column:
            return F.sum(side).over(Window.partitionBy(*keys))

        none = (total("c") + 1) / (total() + n)
        one = (total("b", "c") + smoothing * none) / (total("b") + smoothing)
        return (F.col(side) + smoothing * one) / (total("a", "b") + smoothing)

    ratio = grid.select("id", F.log2(chance("good") / chance("bad")).alias("ratio"))
    table = ratio.agg(F.to_json(F.sort_array(F.collect_list(F.struct("id", F.round("ratio", 4).alias("ratio"))))["ratio"]))
    return F.from_json(F.lit(table.first()[0]), "array<double>")


def best_limit(tried: DataFrame, wrong_blocks: float, width: float = 0.01) -> DataFrame:
    """The score under which to block: one row ``limit``, null unless ``tried`` has accepted and rejected URLs.

    ``tried`` has ``accepted`` and ``score``. Of the limits that block at most ``wrong_blocks`` of
    the accepted URLs, it is the one with the least sum of the shares of accepted URLs blocked
    and rejected URLs allowed. Scores are counted in steps of ``width``, whatever their number.
    """
    steps = (tried.where("score is not null").groupBy(F.floor(F.col("score") / width).alias("step"))
             .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")))
    below, all_steps = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def share_below(side: str) -> Column:
        return F.coalesce(F.sum(side).over(below), F.lit(0)) / F.nullif(F.sum(side).over(all_steps), F.lit(0))

    gap_start = F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, F.col("step"))
    shares = steps.select(((gap_start + F.col("step")) * (width / 2)).alias("limit"),
                          share_below("good").alias("wrong"), (1 - share_below("bad")).alias("missed"))
    return (shares.where((F.col("wrong") <= wrong_blocks) & F.col("missed").isNotNull())
            .agg(F.min(F.struct((F.col("wrong") + F.col("missed")).alias("error"), "limit"))["limit"].alias("limit")))


def filter_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url", smoothing: float = 2.0,
                wrong_blocks: float = 0.05) -> DataFrame:
    """Allow or block every URL: by the longest fitting rule, else by what rules accept and reject elsewhere.

    Two character models learn from the URLs that rules allow and block. A URL without a rule
    is blocked if the models' log-likelihood difference per character is under a limit. The
    limit is set on a fifth of the URLs, kept out of learning: it tells those that rules allow
    from those that rules block with the least error, and would block at most ``wrong_blocks``
    of those that rules allow.

    Returns one row per input row: the key, ``host``, ``path``, ``rule``, ``verdict`` and the
    models' ``score``. Null URLs and URLs without ``://`` have an empty host and path. URLs
    without characters are allowed, and so are all without a rule if rules do not both allow and
    block some of the URLs kept out.
    """
    host, path = host_and_path(pages[url])
    judged = pages.select(pages[key].alias("key"), host.alias("host"), path.alias("path"),
                          _cells(_codes(F.concat(host, path))).alias("cells"))
    judged = judged.withColumns({g: fitting_rule(F.col("host"), F.col("path"), rules, g) for g in ("name", "verdict")})
    known = judged.where("verdict is not null").withColumn("accepted", F.col("verdict") == "allow")
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    ratios = log_ratios(known.where(~held_out), smoothing)

    def score(cells: Column) -> Column:
        total = let(ratios, lambda r: F.aggregate(cells, F.lit(0.0), lambda t, cell: t + F.get(r, cell)))
        return F.when(F.size(cells) > 0, total / F.size(cells))

    tried = known.where(held_out).select("accepted", score(F.col("cells")).alias("score"))
    limit = best_limit(tried, wrong_blocks).scalar()
    model = F.when(F.col("score") < F.col("limit"), "block").otherwise("allow")
    return (judged.select("*", score(F.col("cells")).alias("score"), limit.alias("limit"))
            .select(F.col("key").alias(key), "host", "path", F.col("name").alias("rule"),
                    F.coalesce("verdict", model).alias("verdict"), "score"))
