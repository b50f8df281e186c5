"""Top-k collocation mining using best-first branch and bound.

In a language with ``n`` words in total, a phrase that occurs ``a`` times and splits into parts that occur
``l`` and ``r`` times scores ``1000 a n / (l r)``, minimized over all splits. A phrase is never more frequent
than its suffix, so its score is at most ``1000 n / l`` for each of its prefixes. The first word is the
most frequent prefix, so it gives the tightest upper bound on all extensions of a phrase.

The frontier holds the frequent phrases whose extensions have not been counted. Each pass over the corpus
expands a batch (wave) of those with the highest bounds. A phrase is pruned when its bound falls below the
k-th best score for its language, and the rankings are final once the frontier is empty. The most
frequent words have the lowest bounds, so in a large corpus most phrases are never counted.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm.documents import select_texts
from clipledger.llm.phrase_counts import (
    PhraseBloomFilter,
    count_extensions,
    count_words,
)
from clipledger.llm.ranking import salted_top_per_group
from clipledger.plans.joins import spread_join, union_all
from clipledger.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release,
)

SCORE_SCALE = 1000
UNKNOWN_LANGUAGE = "und"

# The first wave expands ``FIRST_WAVE * top`` phrases, and each later wave grows by a factor of ``WAVE_GROWTH``.
FIRST_WAVE, WAVE_GROWTH = 8, 8

_PHRASE_KEY = ["lang", "phrase"]

# Columns a phrase inherits from its first word: the language's word total, that word's count, and the score bound.
_INHERITED_COLUMNS = ["n", "head_count", "bound"]


@dataclass(frozen=True)
class CollocationRules:
    """Select the ``top`` phrases per language with 2 to ``max_words`` words and at least ``min_count`` occurrences.

    A candidate is dropped if a longer candidate containing it has at least ``cover_percent`` percent of its count.
    """

    min_count: int = 100
    max_words: int = 5
    cover_percent: int = 100
    top: int = 2000

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or self.top < 1:
            raise ValueError(
                "list at least one phrase of at least two words that occurs at least once"
            )


def association_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """Compute ``1000 * a * n / (left * right)``, rounded down. The products are exact up to 38 digits."""
    a, n, left, right = (
        factor.cast("decimal(19, 0)") for factor in (a, n, left, right)
    )
    return F.call_function("div", a * n * SCORE_SCALE, left * right)


def _size() -> Column:
    return F.size(F.split("phrase", " "))


def _slice_phrase(word_count: Column) -> Column:
    """Return the first ``word_count`` words of the phrase. A negative count takes words from the end."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), word_count)


class PhraseSearch:
    """Search state. ``known`` holds every frequent phrase counted so far; ``is_open`` marks those left to expand."""

    def __init__(self, documents: DataFrame, rules: CollocationRules):
        language = F.coalesce(
            F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)
        ).alias("lang")
        self.texts = select_texts(documents, language).select("lang", "text")
        self.rules = rules

        counts = materialize(
            count_words(self.texts).where(F.col("count") >= rules.min_count)
        )
        totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
        bound = association_score(F.lit(1), F.col("n"), F.col("count"), F.lit(1))
        words = spread_join(counts.where("phrase != ''"), totals, "lang")
        self._store(
            words.withColumns(
                {"head_count": F.col("count"), "bound": bound, "is_open": F.lit(True)}
            )
        )
        release(counts)

    def run(self) -> DataFrame:
        """Expand the frontier until it is empty and return the top phrases per language."""
        for iteration in count():
            # There is no pruning threshold until enough phrases are settled to fill a ranking.
            rankings = (
                materialize(self._lists())
                if self.settled_count >= self.rules.top
                else None
            )
            frontier, frontier_size = materialize_with_count(self._frontier(rankings))
            if not frontier_size:
                return self._lists() if rankings is None else rankings
            fraction = (
                FIRST_WAVE * self.rules.top * WAVE_GROWTH**iteration / frontier_size
            )
            # Within a language, a rarer first word means a higher bound.
            cutoff = (
                frontier.agg(
                    F.percentile_approx("head_count", fraction, 100_000)
                ).first()[0]
                if fraction < 1
                else None
            )
            self._expand(
                frontier
                if cutoff is None
                else frontier.where(F.col("head_count") <= cutoff)
            )
            release(frontier)

    def _store(self, known: DataFrame) -> None:
        metrics = F.struct(F.count("*"), F.count_if(~F.col("is_open") & (_size() > 1)))
        self.known, (self.known_count, self.settled_count) = materialize_with_metric(
            known, metrics
        )

    def _frontier(self, rankings: DataFrame | None) -> DataFrame:
        """Return the open phrases whose extensions could still beat or tie their language's k-th best score."""
        frontier = self.known.where("is_open")
        if rankings is not None:
            thresholds = rankings.where(F.col("rank") == self.rules.top).select(
                "lang", "score"
            )
            frontier = spread_join(frontier, thresholds, "lang", "left").where(
                "score IS NULL OR bound >= score"
            )
        return frontier.select(*_PHRASE_KEY, "head_count")

    def _expand(self, phrases: DataFrame) -> None:
        """Count the extensions of ``phrases`` and of their suffixes, which are the right-hand parts of each split."""
        suffixes = phrases.withColumn("words", F.explode(F.sequence(F.lit(1), _size())))
        suffixes = suffixes.select(
            "lang", _slice_phrase(-F.col("words")).alias("phrase")
        )
        entries = union_all(
            self.known.withColumn("is_frequent", F.lit(True)),
            suffixes.withColumn("is_asked", F.lit(True)),
        )
        bloom_filter = self.texts.sparkSession.sparkContext.broadcast(
            PhraseBloomFilter.build(entries, self.known_count)
        )

        extensions = count_extensions(
            self.texts, bloom_filter, self.rules.max_words
        ).where(F.col("count") >= self.rules.min_count)
        extensions = extensions.withColumns(
            {"head": _slice_phrase(F.lit(1)), "is_open": _size() < self.rules.max_words}
        )
        heads = self.known.where(_size() == 1).select(
            "lang", F.col("phrase").alias("head"), *_INHERITED_COLUMNS
        )
        previous = self.known
        closed = suffixes.withColumn("is_open", F.lit(False))
        merged = (
            union_all(
                previous, spread_join(extensions, heads, ["lang", "head"]), closed
            )
            .groupBy(*_PHRASE_KEY)
            .agg(
                *[F.max(name).alias(name) for name in ("count", *_INHERITED_COLUMNS)],
                F.bool_and("is_open").alias("is_open"),
            )
        )
        self._store(merged.dropna(subset="count"))
        release(previous)
        bloom_filter.unpersist()

    def _survivors(self) -> DataFrame:
        """Return the fully expanded candidates that are not covered by a longer phrase.

        Only one-word extensions are compared, since a longer phrase is never more frequent than one it contains.
        """
        subphrases = F.explode(
            F.array(_slice_phrase(_size() - 1), _slice_phrase(1 - _size()))
        ).alias("phrase")
        extensions = self.known.where(_size() > 2).select("lang", subphrases, "count")
        cover_counts = extensions.groupBy(*_PHRASE_KEY).agg(
            F.max("count").alias("cover")
        )
        is_covered = 100 * F.col("cover") >= self.rules.cover_percent * F.col("count")
        settled = self.known.where(~F.col("is_open") & (_size() > 1)).join(
            cover_counts, _PHRASE_KEY, "left"
        )
        return settled.where(F.col("cover").isNull() | ~is_covered).select(
            *_PHRASE_KEY, F.col("count").alias("a"), "n"
        )

    def _lists(self) -> DataFrame:
        """Return the top uncovered candidates per language, among those with all prefixes and suffixes counted."""
        splits = F.sequence(F.lit(1), _size() - 1)
        counts = F.col("counts")
        parts = self._survivors().withColumn(
            "words", F.explode(F.concat(splits, F.transform(splits, lambda x: -x)))
        )
        part_counts = self.known.select("lang", F.col("phrase").alias("part"), "count")
        candidates = (
            spread_join(
                parts.withColumn("part", _slice_phrase(F.col("words"))),
                part_counts,
                ["lang", "part"],
            )
            .groupBy(*_PHRASE_KEY, "a", "n")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("words", "count"))).alias(
                    "counts"
                )
            )
            .where(F.size(counts) == 2 * (_size() - 1))
        )

        def score_split(split: Column) -> Column:
            left = counts[split]
            right = counts[split - _size()]
            score = association_score(F.col("a"), F.col("n"), left, right)
            return F.struct(
                score.alias("score"),
                split.alias("cut"),
                left.alias("l"),
                right.alias("r"),
            )

        scored = candidates.select(
            "*", F.inline(F.array(F.array_min(F.transform(splits, score_split))))
        ).drop("counts")
        ranked = salted_top_per_group(
            scored,
            "lang",
            [F.desc("score"), F.desc("a"), "phrase"],
            self.rules.top,
            "phrase",
        )
        return ranked.select(
            "lang",
            F.col("place").cast("long").alias("rank"),
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
        )


def mine_collocations(
    documents: DataFrame, rules: CollocationRules = CollocationRules()
) -> DataFrame:
    """Return the top phrases per ``lang``: 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases are word n-grams within the text segments defined by ``phrase_counts``; overlapping occurrences count.
    Ties are broken by higher frequency, then by UTF-8 byte order. If splits tie for the minimum, the first is reported.
    A null language becomes ``und``, null and empty texts have no words, and rows are not deduplicated.
    """
    return PhraseSearch(documents, rules).run()
