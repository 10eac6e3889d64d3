"""Toxicity scores from a weighted finite-state grammar.

A lexicon gives each word a class, the grammar of ``abuse_grammar`` weighs every clause, and a logistic curve turns
the total and the density of the matched clauses into a probability. Labels extend the lexicon with the insults of
the corpus at hand, in any language, and fit the curve.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.llm.abuse_grammar import (
    ABUSE,
    END,
    INSULT,
    VIOLENCE,
    WORD,
    LEXICON,
    build_abuse_grammar,
)
from pixelmill.llm.batches import BoundedCache, map_texts
from pixelmill.llm.calibration import Calibration, fit_calibration
from pixelmill.llm.columns import index_range, with_struct_fields
from pixelmill.operators.joins import join_lookup
from pixelmill.sources.storage import materialize_with_metrics

_TOKEN_PATTERN = re.compile(r"[\w']+|[.!?;\n\"“”„«»]")
_SHORTEST_STEM, _LONGEST_STEM = 3, 12
# What makes a word or stem a cue: its rate in toxic texts over that in clean ones, and the evidence for it in nats.
_MIN_RATE_RATIO = 6.0
_MIN_EVIDENCE = 8.0
_VOTES_PER_TEXT = 3
_DEFAULT_CALIBRATION = Calibration((4.0, 1.0), -5.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults with their weights (``stem*`` stands for every word that begins so), and the curve.

    As it is, without fitting, the model knows the built-in English words.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: Calibration = _DEFAULT_CALIBRATION


def _tokenise(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


class ClauseScorer:
    """Runs the lexicon and the grammar over texts within a task."""

    def __init__(self, model: ToxicityModel):
        self._arcs = build_abuse_grammar().arcs
        self._insults = model.insults
        self._listed = {
            word: symbol for symbol, words in LEXICON.items() for word in words.split()
        } | {"\n": END}
        stems = (cue.removesuffix("*") for cue in model.insults if cue.endswith("*"))
        self._stems = tuple(sorted(stems, key=len, reverse=True))
        self._symbols = BoundedCache(self._symbol)

    def _symbol(self, token: str) -> int:
        word = token.strip("'")
        learned = word in self._insults or word.startswith(self._stems)
        return self._listed.get(word, INSULT if learned else WORD)

    def _weight(self, token: str) -> float:
        word = token.strip("'")
        if word in self._listed:
            return 1.0
        return (
            self._insults.get(word)
            or self._insults[next(filter(word.startswith, self._stems)) + "*"]
        )

    def clauses(self, tokens: list[str]) -> list[float]:
        """The weight of every clause that the grammar matches."""
        symbols = bytes(map(self._symbols.__getitem__, tokens))
        if INSULT not in symbols and VIOLENCE not in symbols:
            return []
        arcs, state, weights = self._arcs, 0, [0.0]
        for token, symbol in zip(tokens, symbols):
            state, output, weight = arcs[state][symbol]
            if output == ABUSE:
                weights[-1] += weight * self._weight(token)
            elif output == END and weights[-1]:
                weights.append(0.0)
        return [weight for weight in weights if weight]


def _compute_features(total: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The weight of the matched clauses, in all and per hundred tokens. Short texts count as a hundred."""
    return np.log1p(np.column_stack([total, 100 * total / np.maximum(tokens, 100)]))


def _word_and_stems(word: Column) -> Column:
    """The word itself and its stems."""
    lengths = index_range(
        F.least(F.length(word), F.lit(_LONGEST_STEM)) - _SHORTEST_STEM + 1
    )
    stems = F.transform(
        lengths,
        lambda extra: F.concat(
            F.substring(word, 1, extra + _SHORTEST_STEM), F.lit("*")
        ),
    )
    return F.array_append(stems, word)


def _learn_insults(examples: DataFrame, max_insults: int) -> dict[str, float]:
    """Find the words and stems that are far commoner in toxic texts, weighted by the share of their uses there.

    Near copies of one toxic text make all its rare words look guilty. So each toxic text votes only for the few
    cues that explain it best, and a cue must still stand out when just its uses in those texts are counted.
    """

    def distinct_words(texts: list[str]) -> pa.Array:
        words = [
            list({token.strip("'") for token in set(_tokenise(text))}) for text in texts
        ]
        return pa.array(words, pa.list_(pa.string()))

    is_toxic = F.col("label") == 1
    words = map_texts(lambda: distinct_words, "array<string>")
    uses = examples.select(
        "label", F.xxhash64("text").alias("example"), F.explode(words).alias("word")
    )
    counts = uses.groupBy("word").agg(
        F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")
    )
    counts, total = materialize_with_metrics(
        counts, toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    if not total["toxic"] or not total["clean"]:
        return {}

    toxic = F.col("toxic")
    clean = F.col("clean")
    share = total["toxic"] / (total["toxic"] + total["clean"])
    precision = toxic / (toxic + clean)
    evidence = toxic * F.log(precision / share) + F.coalesce(
        clean * F.log((1 - precision) / (1 - share)), F.lit(0)
    )
    stands_out = (toxic / share >= _MIN_RATE_RATIO * clean / (1 - share)) & (
        evidence >= _MIN_EVIDENCE
    )
    cues = (
        counts.withColumn("cue", F.explode(_word_and_stems(F.col("word"))))
        .groupBy("cue")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(stands_out)
        .select("cue", "clean", evidence.alias("evidence"), precision.alias("weight"))
    )

    # On equal evidence, the narrower cue wins: a word before a stem, a longer stem before a shorter.
    merit = F.struct(
        "evidence",
        ~F.col("cue").endswith("*"),
        F.length("cue"),
        "cue",
        "clean",
        "weight",
    )
    offered = uses.filter(is_toxic).withColumn(
        "cue", F.explode(_word_and_stems(F.col("word")))
    )
    offered = join_lookup(offered, cues, ["cue"], salt_by="example").repartition(
        "example"
    )
    best = (
        offered.groupBy("example", "word")
        .agg(F.max(merit).alias("best"))
        .groupBy("example", "best")
        .count()
    )
    ranked = best.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("example").orderBy(F.desc("best"))),
    )
    elected = (
        ranked.filter(F.col("place") <= _VOTES_PER_TEXT)
        .groupBy("best.cue", "best.clean", "best.weight")
        .agg(F.count("*").alias("votes"), F.sum("count").alias("toxic"))
        .filter((F.col("votes") > 1) & stands_out)
    )
    return dict(
        elected.orderBy(F.desc("votes"), "cue")
        .limit(max_insults)
        .select("cue", "weight")
        .collect()
    )


def fit_toxicity_model(examples: DataFrame, max_insults: int = 5000) -> ToxicityModel:
    """Learn from a bounded sample of ``text`` and ``label`` (1 is toxic), such as ``samples.labelled_sample`` gives.

    At most ``max_insults`` entries join the lexicon. Without examples of both labels, the model is the built-in one.
    """
    model = ToxicityModel(_learn_insults(examples, max_insults))
    measured = score_toxicity(examples, model).select(
        "abuse_weight", "n_tokens", "label"
    )
    total, tokens, labels = np.array(sorted(measured.collect())).reshape(-1, 3).T
    return replace(
        model,
        calibration=fit_calibration(
            _compute_features(total, tokens), labels, _DEFAULT_CALIBRATION
        ),
    )


def _predict_toxicity(model: ToxicityModel) -> Column:
    def start() -> Callable[[list[str]], pa.Array]:
        scorer = ClauseScorer(model)

        def score(texts: list[str]) -> pa.Array:
            clauses, tokens = zip(
                *[(scorer.clauses(own), len(own)) for own in map(_tokenise, texts)]
            )
            total = np.array([sum(weights) for weights in clauses], float)
            fields = {
                "toxicity": pa.array(
                    model.calibration.probability(
                        _compute_features(total, np.array(tokens))
                    )
                ),
                "abusive_clauses": pa.array(map(len, clauses), pa.int64()),
                "abuse_weight": pa.array(total),
                "n_tokens": pa.array(tokens, pa.int64()),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return score

    return map_texts(
        start,
        "toxicity double, abusive_clauses long, abuse_weight double, n_tokens long",
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Run the grammar over every whole text, without a shuffle.

    Adds ``toxicity`` (a probability), the number of ``abusive_clauses``, their total ``abuse_weight`` and
    ``n_tokens``. Columns of those names are replaced and others kept. A null or empty text scores like any text
    without a matched clause. Rows are treated one by one, so repeats stay and no rows give no rows.
    """
    return with_struct_fields(documents, _predict_toxicity(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows whose :func:`score_toxicity` is below the threshold, with all their columns unchanged."""
    return documents.filter(_predict_toxicity(model)["toxicity"] < threshold)
