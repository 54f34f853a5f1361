"""Mix documents to target domain weights when a document's domain is known only by chance.

A classifier learned from a labelled table gives every document a probability
of each domain.  A document's rate says how often it goes into the mixture:
below 1 it may be left out, above 1 it repeats.  Projected-gradient least squares
fit nonnegative rates at which each domain's expected tokens, rate times tokens
times probability summed over all documents, match the targets.

Every rate starts at 1 and moves with the document's probabilities only, so
documents that share them share a rate and the steps run over one row for each
such class, however many documents there are.  A step is one aggregation, and the
driver sees one total for each domain.  Everything is DataFrame expressions.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.texts import stored

#: At most about so many labelled texts are learned from, chosen by a hash of their id.
SAMPLE = 6_000
BUCKETS = 1 << 16
PRIOR = 3.0  # texts
#: A word counts only if it is in this share of a domain's texts, and in three of them ...
SUPPORT = 0.01
#: ... and if it makes the domain so many times likelier or unlikelier (natural logarithm).
LEAST_WEIGHT = 1.5
#: Weights are whole numbers in this unit, so that their sums do not depend on the order of words.
UNIT = 0.01
#: How far a text's summed weights count, as a logarithm.
FARTHEST = 12.0
SYMBOLS = "#*$%&|<>!"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEVELS = 9  # of each measure of a text's shape

#: A domain whose likeliest documents would have to repeat more often than this cannot reach its target.
MOST_REPEATS = 10
#: How near the totals come to the targets, as a share of the mixture, and the most steps to get there.
CLOSE, MOST_STEPS = 1e-3, 300
PATIENCE = 20  # steps without a twentieth of progress, after which the targets are out of reach
STEPS_AT_ONCE = 8  # between two written tables


def words(text: Column) -> Column:
    """The text in lower case, cut at white space and punctuation."""
    return F.split(F.lower(text), r"[\s.,;:?]+")


def shape(text: Column, parts: Column) -> list[Column]:
    """Levels from 0 to LEVELS - 1 of a text's symbols, capitals and repeated words."""
    count = lambda marks: F.length(text) - F.length(F.translate(text, marks, ""))
    measures = [
        count(SYMBOLS) / F.size(parts),
        count(CAPITALS) / F.greatest(F.length(text), F.lit(1)),
        1 - F.size(F.array_distinct(parts)) / F.size(parts),
    ]
    return [F.least(F.floor(measure * LEVELS), F.lit(LEVELS - 1)).cast("int") for measure in measures]


def once(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def constant(numbers, kind: str) -> Column:
    """A constant array; as text it is data to Spark, which then compiles the same code for all numbers."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{kind}>")


@dataclass(frozen=True)
class DomainModel:
    """A softmax over summed word weights and the levels of a text's shape."""

    domains: tuple[str, ...]
    weights: tuple[tuple[int, ...], ...]  # for each domain, by a word's bucket
    factors: tuple[tuple[float, ...], ...] = ()  # for each domain: start, one for each sum, one for each level

    def signs(self, text: Column) -> Column:
        """A struct of each domain's summed weights, the text's levels and its number of words; a null text is an empty one."""

        def summed(parts: Column) -> Column:
            buckets = F.transform(parts, bucket)
            add = lambda table: lambda so_far, at: so_far + F.get(table, at)
            sums = once(
                buckets,
                lambda held: F.array(
                    *(F.aggregate(held, F.lit(0).cast("long"), add(constant(own, "bigint"))) for own in self.weights)
                ),
            )
            n_tokens = F.size(F.array_remove(parts, "")).cast("long")
            return F.struct(sums.alias("sums"), F.array(*shape(whole, parts)).alias("levels"), n_tokens.alias("n_tokens"))

        whole = F.coalesce(text, F.lit(""))
        return once(words(whole), summed)

    def chances(self, signs: Column) -> list[Column]:
        """Each domain's probability in whole thousandths; the first takes what the others leave."""

        def odds(own: tuple[float, ...]) -> Column:
            table = constant(own, "double")
            total = F.get(table, F.lit(0))
            for i in range(len(self.domains)):
                near = F.greatest(F.least(F.get(signs["sums"], F.lit(i)) * UNIT, F.lit(FARTHEST)), F.lit(-FARTHEST))
                total = total + near * F.get(table, F.lit(1 + i))
            for i in range(3):
                total = total + F.get(table, F.get(signs["levels"], F.lit(i)) + (1 + len(self.domains) + i * LEVELS))
            return F.exp(F.greatest(F.least(total, F.lit(50.0)), F.lit(-50.0)))

        values = [odds(own) for own in self.factors]
        others = [F.floor(value / sum(values[1:], values[0]) * 1000) for value in values[1:]]
        return [(1000 - sum(others[1:], others[0])) / 1000, *(other / 1000 for other in others)]


def bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def train(
    documents: DataFrame, labelled: DataFrame, domains: tuple[str, ...], sample: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text"
) -> DomainModel:
    """Learn two or more domains from a labelled table (id, domain).

    Rows with nulls or other domains are left out.  A domain without labelled
    texts gets a very low probability everywhere.
    """
    if len(domains) < 2:
        raise ValueError("a mixture has two domains at least")
    spark = documents.sparkSession
    labelled = labelled.select(F.col(id_column).alias("id"), "domain").filter(F.col("domain").isin(*domains)).distinct()
    part = min(1.0, sample / max(labelled.count(), 1))
    chosen = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(part * 1_000_000))
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = stored(spark, texts.join(F.broadcast(chosen), "id").select("domain", "text"), "mixing_sample")
    counts = {row.domain: row["count"] for row in texts.groupBy("domain").count().collect()}
    held = texts.select("domain", F.explode(F.array_distinct(F.transform(words(F.col("text")), bucket))).alias("at"))
    table = np.zeros((len(domains), BUCKETS))
    for row in held.groupBy("domain", "at").count().filter("count > 2").collect():  # BUCKETS for each domain at most
        table[domains.index(row.domain), row["at"]] = row["count"]
    sizes = np.array([counts.get(domain, 0) for domain in domains], float)
    weights = []
    for i in range(len(domains)):
        # How a word moves the share of this domain among all texts, drawn to the share that it has anyway.
        share = (sizes[i] + 0.5) / (sizes.sum() + 1)
        among = (table[i] + PRIOR * share) / (table.sum(0) + PRIOR)
        weight = np.log(among / (1 - among)) - np.log(share / (1 - share))
        backed = (table[i] >= max(3, SUPPORT * sizes[i])) | (table.sum(0) - table[i] >= max(3, SUPPORT * (sizes.sum() - sizes[i])))
        weight[~backed | (np.abs(weight) < LEAST_WEIGHT)] = 0
        weights.append(tuple(np.round(weight / UNIT).astype(int).tolist()))
    model = DomainModel(domains, tuple(weights))
    rows = texts.select("domain", model.signs(F.col("text")).alias("signs")).select("domain", "signs.sums", "signs.levels").collect()
    return DomainModel(domains, model.weights, softmax_factors(rows, domains))


def softmax_factors(rows: list, domains: tuple[str, ...]) -> tuple[tuple[float, ...], ...]:
    """The likeliest factors of each domain over labelled (domain, sums, levels), by gradient steps with a little decay."""
    size = len(domains)
    signs = np.zeros((len(rows), 1 + size + 3 * LEVELS))
    own = np.zeros((len(rows), size))
    for at, (domain, sums, levels) in enumerate(rows):
        signs[at, 0] = 1
        signs[at, 1 : 1 + size] = np.clip(np.array(sums) * UNIT, -FARTHEST, FARTHEST)
        signs[at, [1 + size + i * LEVELS + level for i, level in enumerate(levels)]] = 1
        own[at, domains.index(domain)] = 1
    factors = np.zeros((signs.shape[1], size))
    factors[0, own.sum(0) == 0] = -12
    if rows:
        scale = 1 / (np.sqrt((signs**2).mean(0)) + 0.05)  # evens out the signs, so that all learn alike
        signs = signs * scale
        step = 1 / (0.5 * np.linalg.norm(signs, 2) ** 2 / len(rows) + 1e-3)
        fitted, last = factors / scale[:, None], factors / scale[:, None]
        for turn in range(1500):
            ahead = fitted + turn / (turn + 3) * (fitted - last)
            odds = np.exp(np.clip(signs @ ahead, -50, 50))
            slope = signs.T @ (odds / odds.sum(1, keepdims=True) - own) / len(rows) + 1e-4 * ahead
            slope[0, own.sum(0) == 0] = 0
            fitted, last = ahead - step * slope, fitted
        factors = fitted * scale[:, None]
    return tuple(tuple(float(x) for x in column) for column in factors.T)


# --- rates --------------------------------------------------------------------


def moved(rate: Column, before: Column, chances: list[Column], steps: list[list[float]]) -> Column:
    """(rate, before) after projected steps: each a momentum and, for each domain, how far its documents go down.

    ``steps`` enters as data, so Spark compiles the same code for all of them.
    """
    listed = F.transform(F.split(F.lit(";".join(",".join(map(str, step)) for step in steps)), ";"), lambda s: F.split(s, ",").cast("array<double>"))

    def step(state: Column, move: Column) -> Column:
        down = [chance * F.get(move, F.lit(1 + i)) for i, chance in enumerate(chances)]
        ahead = state["rate"] + F.get(move, F.lit(0)) * (state["rate"] - state["before"])
        return F.struct(F.greatest(F.lit(0.0), ahead - sum(down[1:], down[0])).alias("rate"), state["rate"].alias("before"))

    return F.aggregate(listed, F.struct(rate.alias("rate"), before.alias("before")), step) if steps else F.struct(rate.alias("rate"), before.alias("before"))


def wanted_tokens(classes: DataFrame, domains: tuple[str, ...], targets: dict[str, float]) -> dict[str, float]:
    """Each domain's tokens in the mixture, for the domains that these documents can supply.

    The first domain that they hold keeps all its tokens, which gives the
    mixture its size.  A domain is out of reach if the documents that it is
    likeliest for would have to repeat more than MOST_REPEATS times; it is
    reported, and the others share the mixture.
    """
    names = [F.col(f"`{d}`") for d in domains]
    expected = [F.sum(F.col("n_tokens") * name) for name in names]
    likeliest = [F.sum(F.when(name == F.greatest(*names), F.col("n_tokens"))) for name in names]
    row = [float(value or 0) for value in classes.agg(*(total.alias(f"s{i}") for i, total in enumerate(expected + likeliest))).first()]
    own, sure = dict(zip(domains, row, strict=False)), dict(zip(domains, row[len(domains) :], strict=True))
    left = {domain: targets[domain] for domain in domains if targets[domain] > 0}
    while left:
        size = next((own[d] / share for d, share in left.items() if sure[d] > 0), 0.0)
        scarce = [d for d, share in left.items() if sure[d] * MOST_REPEATS < share * size or not sure[d]]
        if not scarce:
            break
        left = {d: share for d, share in left.items() if d not in scarce}
        left = {d: share / sum(left.values()) for d, share in left.items()}
    if missing := [d for d in domains if targets[d] > 0 and d not in left]:
        warnings.warn(f"too few documents to mix in the domains {', '.join(missing)}; the others share the mixture", stacklevel=2)
    return {d: share * size for d, share in left.items()}


def fit_steps(chances: DataFrame, domains: tuple[str, ...], targets: dict[str, float], close: float = CLOSE) -> list[list[float]]:
    """Projected-gradient steps that take rates of 1 to where expected domain tokens match the targets.

    ``chances`` has n_tokens and a probability column for each domain.  The
    step size comes from the small matrix of the domains' totals, and momentum
    carries on where domains are told apart weakly.  Domains that the documents
    cannot supply are left out, with a warning.
    """
    spark, names = chances.sparkSession, [F.col(f"`{d}`") for d in domains]
    classes = stored(spark, chances.groupBy(*names).agg(F.sum("n_tokens").alias("n_tokens")).filter("n_tokens > 0"), "mixing")
    wanted = wanted_tokens(classes, domains, targets)
    if not wanted:
        return []
    goal = np.array([wanted.get(d, 0.0) for d in domains])
    size = goal.sum()
    # Errors count in proportion to the target, and a domain that is not asked for is not pulled at all.
    pull = np.array([1 / wanted[d] if d in wanted else 0.0 for d in domains])
    pairs = classes.agg(*(F.sum(F.col("n_tokens") * a * b) for a in names for b in names)).first()
    between = np.array([float(x) for x in pairs]).reshape(len(domains), -1) * np.sqrt(np.outer(pull, pull))
    reach = 1 / np.linalg.eigvalsh(between)[-1]

    table = classes.withColumn("rate", F.lit(1.0)).withColumn("before", F.lit(1.0))
    steps, pending = [], []
    now = before = None
    speed, costs = 1.0, []
    while True:
        state = table.withColumn("state", moved(F.col("rate"), F.col("before"), names, pending))
        totals = state.agg(*(F.sum(F.col("n_tokens") * F.col("state.rate") * name) for name in names)).first()
        now, before = np.array([float(x) for x in totals]), now
        error = np.abs(now - goal)[pull > 0].max() / size
        costs.append((pull * (now - goal) ** 2).sum())
        stuck = len(costs) > PATIENCE and min(costs[-PATIENCE:]) > 0.95 * min(costs[:-PATIENCE])
        if error <= close or stuck or len(steps) == MOST_STEPS:
            break
        if len(pending) == STEPS_AT_ONCE:
            columns = [*names, "n_tokens", F.col("state.rate").alias("rate"), F.col("state.before").alias("before")]
            table, pending = stored(spark, state.select(*columns), "mixing"), []
        # Momentum starts anew whenever it led away from the targets.
        worse = len(costs) > 1 and costs[-1] > costs[-2]
        faster = 1.0 if worse else (1 + np.sqrt(1 + 4 * speed**2)) / 2
        momentum = 0.0 if worse or before is None else (speed - 1) / faster
        ahead = now + momentum * (now - before) if before is not None else now
        speed = faster
        step = [float(momentum), *(reach * pull * (ahead - goal)).tolist()]
        steps.append(step)
        pending = [*pending, step]
    if error > close:
        reached = ", ".join(f"{d} {a / size:.4f} of {b / size:.4f}" for d, a, b in zip(domains, now, goal, strict=True) if b)
        warnings.warn(f"the mixture's targets were not met: {reached}", stacklevel=2)
    return steps


def rate_of(chances: list[Column], steps: list[list[float]], n_tokens: Column) -> Column:
    """A document's rate after all steps; a text without tokens bears on no target and stays as it is."""
    one = F.lit(1.0)
    return F.when(n_tokens > 0, moved(one, one, chances, steps)["rate"]).otherwise(one)


def with_chances(documents: DataFrame, model: DomainModel, text: Column) -> DataFrame:
    """The input with n_tokens (words) and a probability column for each domain."""
    signed = documents.select("*", model.signs(text).alias("_signs"))
    columns = [chance.alias(d) for d, chance in zip(model.domains, model.chances(F.col("_signs")), strict=True)]
    return signed.select(*documents.columns, F.col("_signs.n_tokens").alias("n_tokens"), *columns)


def copies(rate: Column, id_column: str) -> Column:
    """How often a document goes into the mixture: its rate rounded up or down by a hash of its id."""
    return F.floor(rate + F.pmod(F.xxhash64(F.col(id_column), F.lit("mixture")), F.lit(1 << 20)) / F.lit(float(1 << 20))).cast("int")


def mixture_rates(
    documents: DataFrame, labelled: DataFrame, targets: dict[str, float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document's domain probabilities, rate and number of copies in the mixture.

    Returns one row for each input row: id, n_tokens (words), p_<domain> for
    each target, rate, copies.  Null and empty texts have no tokens; their
    rate is 1.  An empty table gives no rows.
    """
    domains = tuple(targets)
    model = train(documents, labelled, domains, id_column=id_column, text_column=text_column)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("_text"))
    chances = stored(documents.sparkSession, with_chances(texts, model, F.col("_text")).drop("_text"), "mixing")
    names = [F.col(f"`{d}`") for d in domains]
    rate = rate_of(names, fit_steps(chances, domains, targets), F.col("n_tokens"))
    return chances.select(
        F.col("id").alias(id_column), "n_tokens", *(name.alias(f"p_{d}") for name, d in zip(names, domains, strict=True)), rate.alias("rate")
    ).withColumn("copies", copies(F.col("rate"), id_column))


def mixed(documents: DataFrame, model: DomainModel, targets: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The mixture itself: the same rows and columns, each row as often as its rate says.

    ``model`` comes from ``train``, best on documents from before any were
    taken out.  The texts are written down with their probabilities, so that
    they are read once and never shuffled.  Null and empty texts stay once.
    """
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"))
    rows = stored(documents.sparkSession, with_chances(rows, model, F.col(f"row.`{text_column}`")), "mixing")
    names = [F.col(f"`{d}`") for d in model.domains]
    steps = fit_steps(rows.drop("row"), model.domains, targets)
    times = copies(rate_of(names, steps, F.col("n_tokens")), f"row.`{id_column}`")
    return rows.select("row", F.explode(F.sequence(F.lit(0), times)).alias("copy")).filter("copy > 0").select("row.*")
