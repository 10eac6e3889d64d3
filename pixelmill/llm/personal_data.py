"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016), using only DataFrame operations.

Regular expressions detect the protected entities: e-mail addresses, IP addresses, card numbers and phone numbers.
Masking them is not enough if another word, such as a rare name, identifies the same person. Corpus statistics are
therefore used to estimate the fraction of an entity's information content that a term discloses::

    disclosure(entity, term) = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

A term at or above the threshold for any entity is generalised to its stem (a short prefix) wherever it occurs. If
the stem also reaches the threshold, the term is removed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.llm.columns import (
    bind,
    prefix_scan,
    text_or_empty,
    unpack_row,
    with_binary_search,
)
from pixelmill.operators.execution import with_column_evaluated_once
from pixelmill.operators.joins import join_lookup
from pixelmill.session import parallelism
from pixelmill.sources.storage import materialize

TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
TERM_KIND = "term"
STEM_LENGTH = 3


@dataclass(frozen=True)
class EntityKind:
    """A kind of protected entity, detected as the leftmost non-overlapping matches of ``pattern`` that pass ``valid``.

    ``hint`` is a cheap prefilter pattern that every match contains, so most texts can skip the full pattern.
    """

    name: str
    pattern: str
    hint: str = ""
    valid: Callable[[Column], Column] = lambda match: F.lit(True)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    values = F.transform(
        F.split(F.reverse(_extract_digits(match)), "").cast("array<int>"), luhn_value
    )
    checksum = F.aggregate(values, F.lit(0), lambda total, value: total + value)
    return F.when(
        F.length(_extract_digits(match)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long runs; matches are unchanged.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityKind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", _is_ipv4_address
    ),
    EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", valid=_is_card_number),
    EntityKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", valid=_is_phone_number),
)


def _find_match_spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Return each match as (start, rank, end, kind, value). Offsets are in code points and ``end`` is exclusive."""

    def build_span(value: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(value),
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(kind),
            "value": value,
        }
        return F.struct(*[column.alias(name) for name, column in fields.items()])

    def locate_matches(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(values, prefix_scan(segment_lengths, add), build_span)

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def find_entity_spans(
    text: Column, kinds: Sequence[EntityKind] = ENTITY_KINDS
) -> Column:
    """Return the spans of protected entities in a text, sorted by start offset and then by position in ``kinds``."""

    def find_kind_spans(rank: int, kind: EntityKind) -> Column:
        prefiltered = (
            F.when(text.rlike(kind.hint), text).otherwise("") if kind.hint else text
        )
        return F.filter(
            _find_match_spans(prefiltered, kind.pattern, kind.name, rank),
            lambda span: kind.valid(span["value"]),
        )

    return F.sort_array(
        F.concat(*[find_kind_spans(rank, kind) for rank, kind in enumerate(kinds)])
    )


def _find_term_spans(text: Column, kinds: Sequence[EntityKind]) -> Column:
    return _find_match_spans(text, TERM_PATTERN, TERM_KIND, len(kinds))


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, STEM_LENGTH), F.lit("*"))


def _with_stems(terms: Column) -> Column:
    return bind(terms, lambda values: F.array_union(values, F.transform(values, _stem)))


def _summarise_distinct_texts(
    texts: DataFrame, kinds: Sequence[EntityKind]
) -> DataFrame:
    """Return one row per distinct text containing an entity, with its ``copies``, ``entities``, terms and stems.

    Terms and stems that occur only inside entities go in ``covered`` and the rest in ``exposed``.
    ``wording`` is the id of the distinct text.
    """
    text = F.col("text")
    distinct_texts = (
        texts.filter(F.size(find_entity_spans(text, kinds)) > 0)
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
    )
    distinct_texts = with_column_evaluated_once(
        distinct_texts, "spans", find_entity_spans(text, kinds)
    )
    spans = _drop_covered_terms(F.concat("spans", _find_term_spans(text, kinds)))
    terms = F.transform(
        F.filter(spans, lambda span: span["kind"] == TERM_KIND),
        lambda span: F.lower(span["value"]),
    )
    distinct_texts = with_column_evaluated_once(
        distinct_texts, "exposed", _with_stems(terms)
    )
    entities = F.transform(
        "spans", lambda span: F.xxhash64(span["kind"], F.lower(span["value"]))
    )
    columns = {
        "wording": F.monotonically_increasing_id(),
        "entities": F.array_distinct(entities),
        "covered": F.array_except(_with_stems(_extract_terms(text)), "exposed"),
    }
    return materialize(distinct_texts.withColumns(columns).drop("text", "spans"))


def _group_entities(distinct_texts: DataFrame) -> DataFrame:
    """Return the entities of each distinct text as ``groups``, an array of (with_entity, group).

    Entities that occur in exactly the same texts have identical co-occurrence counts, so one group represents them all.
    """
    mentions = distinct_texts.select(
        "wording", "copies", F.explode("entities").alias("entity")
    )
    counts = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.bit_xor(F.xxhash64("wording")).alias("group"),
    )
    mentions = join_lookup(mentions, counts, ["entity"], salt_by="wording")
    return materialize(
        mentions.groupBy("wording").agg(
            F.collect_set(F.struct("with_entity", "group")).alias("groups")
        )
    )


def _count_cooccurrences(
    texts: DataFrame, kinds: Sequence[EntityKind], num_documents: int, threshold: float
) -> DataFrame:
    """Return document counts and ``support`` for each (entity group, term) pair that could reach the threshold."""

    def can_reach_threshold(entity_doc_count: Column) -> Column:
        # A more frequent term stays below the threshold even if it appears in every document containing the entity.
        return F.col("with_term") <= F.ceil(
            num_documents * F.pow(entity_doc_count / num_documents, threshold)
        )

    distinct_texts = _summarise_distinct_texts(texts, kinds)
    groups = _group_entities(distinct_texts)
    terms = F.concat("exposed", "covered")
    term_counts = texts.select(
        F.explode(_with_stems(_extract_terms(F.col("text")))).alias("term")
    )
    term_counts = term_counts.groupBy("term").agg(F.count("*").alias("with_term"))
    term_counts = term_counts.join(
        distinct_texts.select(F.explode(terms).alias("term")).distinct(), "term"
    )

    max_entity_counts = groups.select(
        "wording", F.array_max("groups.with_entity").alias("commonest")
    )
    text_terms = join_lookup(distinct_texts, max_entity_counts, ["wording"]).withColumn(
        "n_exposed", F.size("exposed")
    )
    text_terms = text_terms.select(
        "wording",
        "copies",
        "commonest",
        "n_exposed",
        F.posexplode(terms).alias("place", "term"),
    )
    text_terms = join_lookup(
        text_terms, term_counts, ["term"], salt_by="wording"
    ).filter(can_reach_threshold(F.col("commonest")))
    text_terms = text_terms.select(
        "wording",
        "copies",
        "term",
        "with_term",
        (F.col("place") < F.col("n_exposed")).alias("exposed"),
    )
    # Partition by term as well, so a single task does not generate all the pairs for a long text.
    num_partitions = max(
        parallelism(texts.sparkSession), distinct_texts.rdd.getNumPartitions()
    )
    pairs = join_lookup(
        materialize(text_terms.repartition(num_partitions, "wording", "term")),
        groups,
        ["wording"],
        salt_by="term",
    )
    return (
        pairs.select(*text_terms.columns, F.inline("groups"))
        .filter(can_reach_threshold(F.col("with_entity")))
        .groupBy("group", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("with_both"), F.count_if("exposed").alias("support"))
    )


def find_revealing_terms(
    documents: DataFrame,
    kinds: Sequence[EntityKind] = ENTITY_KINDS,
    threshold: float = 0.95,
    *,
    min_support: int = 1
) -> DataFrame:
    """Return (term, disclosure, replacement) for each term that discloses an entity, based on corpus-wide counts.

    A term and an entity co-occur in any document containing both, regardless of distance. The term must appear
    outside entity spans in at least ``min_support`` distinct texts among those documents. The default is 1 because a
    name may appear only once, in the same text as its owner's address. Higher values avoid redacting rare words
    that co-occur by chance.
    """
    texts = documents.select(text_or_empty().alias("text"))
    num_documents = texts.count()
    pairs = _count_cooccurrences(texts, kinds, num_documents, threshold).filter(
        F.col("support") >= min_support
    )

    information_content = F.log(F.lit(num_documents) / F.col("with_entity"))
    pmi = F.log(F.col("with_both") / F.col("with_term")) + information_content
    disclosures = pairs.groupBy("term").agg(
        F.max(F.try_divide(pmi, information_content)).alias("disclosure")
    )
    disclosures = materialize(disclosures.filter(F.col("disclosure") >= threshold))
    is_stem = F.col("term").endswith("*")
    stems = disclosures.filter(is_stem).select(
        F.col("term").alias("stem"), F.lit(True).alias("revealing")
    )
    terms = disclosures.filter(~is_stem).withColumn("stem", _stem(F.col("term")))
    should_remove = F.col("revealing") | (F.length("term") <= STEM_LENGTH)
    return join_lookup(terms, stems, ["stem"], "left", salt_by="term").select(
        "term",
        "disclosure",
        F.when(should_remove, "").otherwise(F.col("stem")).alias("replacement"),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each sorted span and after the last one."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _drop_covered_terms(spans: Column) -> Column:
    """Sort spans and drop the terms that start inside an entity."""

    def filter_spans(sorted_spans: Column) -> Column:
        return bind(
            _running_max_end(sorted_spans),
            lambda ends: F.filter(
                sorted_spans,
                lambda span, i: (span["kind"] != TERM_KIND)
                | (span["start"] >= ends[i]),
            ),
        )

    return bind(F.sort_array(spans), filter_spans)


def _find_redaction_spans(
    text: Column, revealing_terms: Column, kinds: Sequence[EntityKind]
) -> Column:
    """Return (kind, start, end, replacement) spans for entities and for ``revealing_terms``, which must be sorted."""

    def mask_entity(span: Column) -> Column:
        return span.withField(
            "value", F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        )

    def replace_terms(find_index: Callable[[Column], Column]) -> Column:
        def lookup_term(span: Column) -> Column:
            return F.get(revealing_terms, find_index(F.lower(span["value"])))

        matches = F.filter(
            _find_term_spans(text, kinds),
            lambda span: lookup_term(span)["term"] == F.lower(span["value"]),
        )
        return F.transform(
            matches,
            lambda span: span.withField("value", lookup_term(span)["replacement"]),
        )

    def to_redaction_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return F.struct(*fields, span["value"].alias("replacement"))

    term_spans = F.when(
        revealing_terms.isNotNull(),
        with_binary_search(revealing_terms["term"], replace_terms),
    ).otherwise(F.array())
    spans = F.concat(
        F.transform(find_entity_spans(text, kinds), mask_entity), term_spans
    )
    return F.transform(_drop_covered_terms(spans), to_redaction_span)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text. Slices a character array because each substring call would scan from the start."""

    def rebuild_text(chars: Column, ends: Column) -> Column:
        def build_segment(end: Column, i: Column) -> Column:
            next_span = F.get(spans, i)
            length = F.greatest(
                F.coalesce(next_span["start"], F.size(chars)) - end, F.lit(0)
            )
            return F.concat_ws(
                "", F.slice(chars, end + 1, length), next_span["replacement"]
            )

        return F.array_join(F.transform(ends, build_segment), "")

    redacted = bind(
        F.split(text, ""),
        lambda chars: bind(
            _running_max_end(spans), lambda ends: rebuild_text(chars, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def sanitise(
    documents: DataFrame,
    terms: DataFrame | None = None,
    kinds: Sequence[EntityKind] = ENTITY_KINDS,
) -> DataFrame:
    """Mask protected entities in each document's full text, and generalise or remove the terms that reveal them.

    ``terms`` defaults to the result of :func:`find_revealing_terms` on these documents. Adds ``sanitised`` (the
    redacted text) and ``spans``, an array of (kind, start, end, replacement) sorted by start and then kind, with
    offsets in code points of the original text. Existing columns with those names are overwritten and all others
    are preserved. Entities of different kinds may overlap, and each gets its own mask. Null text is treated as
    empty, duplicate rows and null ids get no special handling, and empty input returns an empty DataFrame.
    """
    terms = find_revealing_terms(documents, kinds) if terms is None else terms
    rows = documents.select(
        F.struct("*").alias("row"),
        F.xxhash64("doc_id", "text").alias("document"),
        text_or_empty().alias("text"),
    )
    doc_terms = rows.select(
        "document", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    doc_terms = join_lookup(
        doc_terms, terms.select("term", "replacement"), ["term"], salt_by="document"
    )
    revealing_terms = F.sort_array(
        F.collect_set(F.struct("term", "replacement"))
    ).alias("revealing")
    rows = join_lookup(
        rows, doc_terms.groupBy("document").agg(revealing_terms), ["document"], "left"
    )
    rows = with_column_evaluated_once(
        rows, "spans", _find_redaction_spans(F.col("text"), F.col("revealing"), kinds)
    )
    return unpack_row(
        rows,
        {
            "spans": F.col("spans"),
            "sanitised": _replace_spans(F.col("text"), F.col("spans")),
        },
    )
