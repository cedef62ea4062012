r"""Personal data in texts: patterns with checks, and boosted trees for what they miss.

Generators with high recall propose overlapping candidates: everything that
looks like an e-mail address, IP address, card or phone number before it is
checked, whole runs of digits and separators, and single long groups of digits.
Candidates that pass the checks of their kind are always found.

The others, such as phone numbers without a plus sign, are left to boosted trees.
Nobody has labelled them, but writers introduce some: "call", "card", "host". The
trees learn from a candidate's format and the characters beside it how often
candidates like it are introduced or checked. Phone numbers often are, dates and
amounts are not. The thresholds are calibrated for each kind on documents kept
back, so candidates that nothing introduces are found by their form alone.

All work on texts is in SQL functions. Long runs of text are no problem for the
patterns: quantifiers are possessive and a match starts at the start of its run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sommelier.llm.components import cut_lineage

KINDS = ("email", "ip", "card", "phone")
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "run": r"[+(]?[0-9][\x20().0-9-]*[0-9]",
    "group": r"(?<![0-9])[0-9]{12,19}(?![0-9])",
}
# No match of the patterns crosses the border of such a run.
NUMBER_RUN = r"(?<![\x20().0-9+-])[\x20().+-]*+[0-9][\x20().0-9+-]*+"
ADDRESS_RUN = rf"(?<![A-Za-z0-9._%+@-]){_LOCAL}*+@[A-Za-z0-9._%+@-]*+"
# Words that introduce personal data of a kind, in the languages of the corpus.
CUES = {
    "ip": "ip|host|server",
    "card": "card|visa|mastercard|credit|carte|karte|kreditkarte|tarjeta",
    "phone": "call|phone|telephone|tel|mobile|cell|fax|appelez|téléphone|telefon|handy|teléfono|llame",
}
CONTEXT = 24
# Shorter numbers identify nobody.
MIN_DIGITS = 7

FEATURES = ("form", "passes", "digits", "separators", "dots", "lead", "first", "last", "before", "after")
TREES, RATE = 30, 0.3
# A candidate is added when those like it are introduced at least half as often as introduced ones
# of its kind usually are, and in no case below this share.
MIN_SHARE = 0.2


def _parts(text: Column, pattern: str) -> Column:
    """All matches in a text as an array of (gap before, match, gap after)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.when(F.size(found) > 0, F.split(text, pattern))
    return F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"),
                        F.slice(gaps, 2, F.size(found)).alias("next"))


def _start(keys: list[str]) -> Column:
    """Code points before a match: earlier gaps and matches of the same text, and its own gap."""
    earlier = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    size = F.char_length("part.gap") + F.char_length("part.value")
    return (F.coalesce(F.sum(size).over(earlier), F.lit(0)) + F.char_length("part.gap")).cast("long")


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs that may hold personal data: row, doc_id, group, run, before, after, start.

    Every document has at least one row; ``run`` is null where nothing was found.
    """
    text = F.coalesce("text", F.lit(""))
    address = F.when(F.contains(text, F.lit("@")), _parts(text, ADDRESS_RUN))
    groups = F.array(F.struct(F.lit("number").alias("group"), _parts(text, NUMBER_RUN).alias("parts")),
                     F.struct(F.lit("address").alias("group"), address.alias("parts")))
    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .select("row", "doc_id", F.explode(groups).alias("g"))
            .select("row", "doc_id", "g.group", F.posexplode_outer("g.parts").alias("pos", "part"))
            .select("row", "doc_id", "group", "pos", F.col("part.value").alias("run"),
                    F.right("part.gap", F.lit(CONTEXT)).alias("before"),
                    F.left("part.next", F.lit(1)).alias("after"), _start(["row", "group"]).alias("start")))


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match passes the check of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    digit = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 1, digit(i)).when(digit(i) > 4, digit(i) * 2 - 9).otherwise(digit(i) * 2)
    luhn = F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0
    part = lambda p: F.lpad(F.regexp_replace(p, "^0+", ""), 3, "0") <= "255"
    short = lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3
    return (F.when(kind == "email", F.lit(True))
            .when(kind == "ip", F.forall(F.split(value, r"\."), lambda p: short(p) & part(p)))
            .when(kind == "card", F.when(size.between(12, 19), luhn).otherwise(False))
            .when(kind == "phone", size.between(9, 15)).otherwise(False))


def find_candidates(runs: DataFrame) -> DataFrame:
    """Candidates of all generators: their span, whether they are certain or introduced, and the features."""
    matches = None
    for kind, pattern in PATTERNS.items():
        own = (runs.filter((F.col("group") == ("address" if kind == "email" else "number")) & F.col("run").isNotNull())
               .withColumn("kind", F.lit(kind))
               .select("row", "group", "kind", F.col("pos").alias("in_run"), "before", "after",
                       F.col("start").alias("run_start"),
                       F.posexplode(_parts(F.col("run"), pattern)).alias("pos", "part")))
        matches = own if matches is None else matches.union(own)
    value, count = F.col("value"), lambda chars: F.length("value") - F.length(F.regexp_replace("value", chars, ""))
    # Spaces, punctuation and the ends of the text are alike; letters and signs ("$", "#", "/") tell of other numbers.
    side = lambda c: F.when(c.rlike(r"^[\p{L}\p{N}]$"), 1).when(c.rlike(r"^[\p{S}#%/_-]$"), 2).otherwise(0)
    around = F.concat(F.when(F.col("pos") == 0, F.col("before")).otherwise(""), F.right("part.gap", F.lit(CONTEXT)))
    introduced = F.lit(False)
    for kind, words in CUES.items():
        introduced |= (F.col("guess") == kind) & around.rlike(rf"(?iu)(?<!\p{{L}})({words})(?!\p{{L}})[^\p{{L}}]*$")
    size = lambda digits: F.least(F.length(F.regexp_extract("value", digits, 1)), F.lit(5))
    same_span = Window.partitionBy("row", "group", "start", "end")
    base = F.col("kind").isin(*KINDS)
    return (matches.withColumn("start", F.col("run_start") + _start(["row", "group", "in_run", "kind"]))
            .withColumn("value", F.col("part.value"))
            .withColumn("end", F.col("start") + F.char_length("value"))
            .withColumn("digits", count("[0-9]"))
            .filter(F.col("kind").isin("email", "ip") | (F.col("digits") >= MIN_DIGITS))
            .withColumn("named", F.max(base).over(same_span)).filter(~F.col("named") | base)
            .withColumn("digits", F.least("digits", F.lit(20)))
            .withColumn("separators", F.least(count(r"[\x20()-]"), F.lit(4)))
            .withColumn("dots", F.least(count(r"\."), F.lit(4)))
            .withColumn("lead", F.when(value.startswith("+"), 2).when(value.startswith("("), 1).otherwise(0))
            .withColumn("guess", F.when(F.col("kind").isin("email", "ip", "phone"), F.col("kind"))
                        .when((F.col("digits") >= 12) & (F.col("lead") == 0), "card").otherwise("phone"))
            .withColumn("passes", F.coalesce(_valid(F.col("guess"), value), F.lit(False)))
            .withColumn("valid", F.col("passes") & (F.col("kind") == F.col("guess")))
            .withColumn("introduced", introduced)
            .withColumn("passes", F.col("passes").cast("int"))
            .withColumn("form", F.array_position(F.array(*map(F.lit, KINDS)), F.col("guess")).cast("int"))
            .withColumn("first", size("^[^0-9]*([0-9]+)")).withColumn("last", size("([0-9]{1,5})$"))
            .withColumn("before", side(F.right(around, F.lit(1))))
            .withColumn("after", side(F.when(F.col("part.next") == "", F.col("after"))
                                      .otherwise(F.left("part.next", F.lit(1)))))
            .select("row", "guess", "start", "end", "valid", "introduced", *FEATURES))


def _fit_tree(rows: list[Row], gradient: list[float], weight: list[float], depth: int = 3):
    """A regression tree on weighted gradients: a leaf value or (feature, limit, low, high)."""
    total, mass = sum(gradient), sum(weight)
    if depth:
        best = (1e-6, None, None)
        for feature in FEATURES:
            by_value: dict[int, list[float]] = {}
            for row, g, w in zip(rows, gradient, weight):
                sums = by_value.setdefault(row[feature], [0.0, 0.0])
                sums[0] += g
                sums[1] += w
            low = low_mass = 0.0
            for value in sorted(by_value)[:-1]:
                low, low_mass = low + by_value[value][0], low_mass + by_value[value][1]
                gain = (low ** 2 / (low_mass + 1) + (total - low) ** 2 / (mass - low_mass + 1) - total ** 2 / (mass + 1))
                best = max(best, (gain, feature, value), key=lambda b: b[0])
        _, feature, limit = best
        if feature:
            sides = [[i for i, r in enumerate(rows) if (r[feature] > limit) == high] for high in (False, True)]
            return (feature, limit, *(_fit_tree([rows[i] for i in s], [gradient[i] for i in s], [weight[i] for i in s],
                                                depth - 1) for s in sides))
    return RATE * total / (mass + 1)


def _leaf(tree, row: Row) -> float:
    while isinstance(tree, tuple):
        tree = tree[3] if row[tree[0]] > tree[1] else tree[2]
    return tree


def fit_trees(counts: list[Row]) -> tuple[list, dict[int, float]]:
    """Boosted trees and, for each form, the score from which candidates are added.

    ``counts`` has one row for each combination of features and fold: the number of
    candidates (``n``), of those that are certain or introduced (``good``), and of
    introduced ones that are not certain (``cued``). Fold 0 fits the trees, fold 1
    the thresholds. A form that is never introduced needs an even chance.
    """
    rows = [r for r in counts if r.fold == 0]
    margin, trees = [0.0] * len(rows), []
    for _ in range(TREES if rows else 0):
        chance = [1 / (1 + math.exp(-m)) for m in margin]
        trees.append(_fit_tree(rows, [r.good - r.n * p for r, p in zip(rows, chance)],
                               [r.n * p * (1 - p) for r, p in zip(rows, chance)]))
        margin = [m + _leaf(trees[-1], r) for m, r in zip(margin, rows)]
    thresholds = {}
    for form in range(1, len(KINDS) + 1):
        cued = [r for r in counts if r.fold == 1 and r.form == form and r.cued]
        usual = (sum(r.cued / (1 + math.exp(-sum(_leaf(t, r) for t in trees))) for r in cued)
                 / sum(r.cued for r in cued)) if cued else 1.0
        share = max(usual / 2, MIN_SHARE)
        thresholds[form] = math.log(share / (1 - share)) if trees else math.inf
    return trees, thresholds


def _expression(tree) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    feature, limit, low, high = tree
    return F.when(F.col(feature) > limit, _expression(high)).otherwise(_expression(low))


def _without_overlaps(chosen: DataFrame) -> DataFrame:
    """All valid spans, and of the others the longest of each overlapping set that touches no valid one."""
    text = Window.partitionBy("row")
    up_to = lambda order: text.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    taken = (F.coalesce(F.max(F.when(F.col("valid"), F.col("end"))).over(up_to(F.asc("start"))) > F.col("start"), F.lit(False))
             | F.coalesce(F.min(F.when(F.col("valid"), F.col("start"))).over(up_to(F.desc("start"))) < F.col("end"), F.lit(False)))
    in_order = Window.partitionBy("row", "valid").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    longest = Window.partitionBy("row", "valid", "set").orderBy(F.col("start") - F.col("end"), "start", "form")
    return (chosen.withColumn("taken", taken).filter("valid or not taken")
            .withColumn("opens", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
            .withColumn("set", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("place", F.row_number().over(longest)).filter("valid or place = 1"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every document, one row per input row.

    Columns: doc_id; ``checked`` and ``added``, arrays of (start, kind_no, kind,
    end) in order, in code points with exclusive ends. ``checked`` holds the
    matches of the patterns that pass their checks, leftmost first and without
    overlaps for each kind; ``added`` what the trees add beside them. Added spans
    overlap nothing; of several that would, the longest is taken.
    A null text is empty; repeated rows are separate; other columns are ignored.
    """
    runs = cut_lineage(find_runs(docs))
    candidates = cut_lineage(find_candidates(runs))
    # The features have few values each, so the number of their combinations is bounded.
    counts = (candidates.groupBy(*FEATURES, F.pmod(F.xxhash64("row"), F.lit(2)).alias("fold"))
              .agg(F.count("*").alias("n"), F.count_if(F.col("valid") | F.col("introduced")).alias("good"),
                   F.count_if(~F.col("valid") & F.col("introduced")).alias("cued")).collect())
    trees, thresholds = fit_trees(counts)
    score = sum(map(_expression, trees), F.lit(0.0))
    limit = F.element_at(F.array(*[F.lit(thresholds[form]) for form in sorted(thresholds)]), F.col("form"))
    chosen = _without_overlaps(candidates.filter(F.col("valid") | (score > limit)))
    span = F.struct("start", F.col("form").alias("kind_no"), F.col("guess").alias("kind"), "end")
    spans = chosen.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(F.col("valid"), span))).alias("checked"),
        F.sort_array(F.collect_set(F.when(~F.col("valid"), span))).alias("added"))
    none = F.array().cast("array<struct<start:bigint,kind_no:int,kind:string,end:bigint>>")
    return (runs.filter("group = 'number' and coalesce(pos, 0) = 0").select("row", "doc_id").join(spans, "row", "left")
            .select("doc_id", F.coalesce("checked", none).alias("checked"), F.coalesce("added", none).alias("added")))
