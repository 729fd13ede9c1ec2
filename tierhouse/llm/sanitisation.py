"""Information-theoretic sanitisation using only built-in Spark functions.

Based on Sánchez and Batet, "C-sanitized" (2016).

Protected entities are the identifiers found in the corpus (see `identifiers`) plus any listed in the policy.
Removing them is not enough if another term, such as a postcode, reveals one. A term t discloses an entity c if

    PMI(c, t) = log(p(c, t) / (p(c) p(t)))  >=  IC(c) / alpha = -log(p(c)) / alpha,

where probabilities are fractions of all documents, and c and t co-occur in a document if t appears near c. Every
occurrence of a disclosing term is replaced with a non-disclosing generalisation, or redacted if there is none.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm import identifiers
from tierhouse.llm.expressions import expand_struct, let, text_of
from tierhouse.llm.stop_words import ALL_STOP_WORDS
from tierhouse.operators.skew import aggregate_for_skew_join
from tierhouse.sources.scratch import materialize, temporary_folder

# Terms are split on whitespace, control characters, and ASCII, Latin-1, general or CJK punctuation. Case is ignored.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\x{2000}-\x{206F}\x{3000}-\x{303F}"

REDACTED = "[REDACTED]"


def mask_number(term: Column) -> Column:
    """Generalise a number of four digits or more, such as a postcode or a year: 94107 to 9410*, 941** and 94***."""
    masked = (
        F.concat(F.left(term, F.length(term) - n_masked), F.lit("*" * n_masked))
        for n_masked in (1, 2, 3)
    )
    return F.when((term < ":") & term.rlike("^[0-9]{4,}$"), F.array(*masked))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings that limit how much information a term may disclose about an entity.

    With `alpha` set to 1, a term discloses an entity only if it never occurs without it. Higher values are stricter.
    A term and an entity co-occur when they are within `reach` characters. PMI overestimates rare events, so they must
    co-occur in at least `min_passages` differently worded passages from distinct texts. Duplicates count only once.

    `generalise` defines the taxonomy: it returns a term's generalisations, most specific first, or null if it has
    none. `protected` lists additional entities to protect, such as people or diagnoses.
    """

    alpha: float = 1.05
    reach: int = 80
    min_passages: int = 3
    generalise: Callable[[Column], Column] = mask_number
    protected: Collection[str] = ()


def find_sensitive_spans(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and the ordered `spans` of identifiers and disclosing terms for each row of `docs`.

    Term spans have kind `term` and never fall inside an identifier. Null or empty text has no spans. Every row
    counts as a document, including duplicates and rows with a null id.
    """
    annotated = _annotate_spans(
        docs.select(id_column, text_column), policy, text_column
    )
    return annotated.select(F.col("row")[id_column].alias(id_column), "spans")


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Return `docs` with the spans from `find_sensitive_spans` redacted.

    Identifiers are replaced with their kind, and terms with a generalisation or `REDACTED`. `length_column` is
    recomputed where the text changes. Rows without spans and all other columns are unchanged.
    """
    columns = {name: F.col("row")[name] for name in docs.columns}
    redacted = identifiers.redact(F.col("text"), F.col("spans"))
    for name, value in ((text_column, redacted), (length_column, F.length(redacted))):
        if name in columns:
            columns[name] = F.when(F.size("spans") > 0, value).otherwise(columns[name])
    return _annotate_spans(docs, policy, text_column).select(
        *(value.alias(name) for name, value in columns.items())
    )


def find_disclosing_terms(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Return each lowercased `term` that discloses an entity, along with its `substitute`.

    The substitute is the term's most specific non-disclosing generalisation, or `REDACTED` if there is none.
    """
    scanned = _scan_identifiers(docs.select(text_column), policy, text_column)
    with temporary_folder(docs.sparkSession) as scratch_dir:
        contexts = materialize(_extract_entity_contexts(scanned, policy), scratch_dir)
        occurrences = scanned.select(
            F.explode(
                _with_generalisations(_distinct_terms(F.col("rest")), policy)
            ).alias("term")
        )
        doc_freqs = aggregate_for_skew_join(
            occurrences, ["term"], F.count("*").alias("with_term")
        )
        terms = materialize(
            _filter_by_mutual_information(contexts, doc_freqs, docs.count(), policy),
            scratch_dir,
        )
        safe_substitutes = (
            terms.select(
                "term",
                F.posexplode(policy.generalise(F.col("term"))).alias(
                    "level", "broader"
                ),
            )
            .join(terms.select(F.col("term").alias("broader")), "broader", "left_anti")
            .groupBy("term")
            .agg(F.min_by("broader", "level").alias("substitute"))
        )
        return materialize(
            terms.join(safe_substitutes, "term", "left").fillna(
                REDACTED, ["substitute"]
            )
        )


def _scan_identifiers(
    docs: DataFrame, policy: SanitisationPolicy, text_column: str
) -> DataFrame:
    """Return each `row` with its `text`, its PII spans (`identifiers`) and the text with them masked (`rest`)."""
    rows = docs.select(F.struct("*").alias("row"), text_of(text_column).alias("text"))
    pii_spans = F.struct(
        identifiers.find_pii_spans(F.col("text"), policy.protected).alias("identifiers")
    )
    masked_text = identifiers.mask_spans(F.col("text"), F.col("identifiers"))
    return rows.select("row", "text", expand_struct(pii_spans)).withColumn(
        "rest", masked_text
    )


def _tokenize(text: Column) -> Column:
    return F.split(F.lower(text), f"[{_SEPARATORS}]+")


def _distinct_terms(text: Column) -> Column:
    return F.array_remove(F.array_distinct(_tokenize(text)), "")


def _with_generalisations(terms: Column, policy: SanitisationPolicy) -> Column:
    """Extend an array of distinct terms with their generalisations, which are counted like any other term."""

    def add_generalisations(base_terms: Column) -> Column:
        generalisations = F.flatten(
            F.array_compact(
                F.transform(base_terms, lambda term: policy.generalise(term))
            )
        )
        return let(
            generalisations,
            lambda extra: F.when(
                F.size(extra) > 0, F.array_union(base_terms, extra)
            ).otherwise(base_terms),
        )

    return let(terms, add_generalisations)


def _extract_entity_contexts(
    scanned: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the context `terms` of each `entity` mention per distinct text, with the text's number of `copies`."""
    padding = " " * (policy.reach + 1)

    def extract_context(padded: Column, mention: Column) -> Column:
        window_tokens = _tokenize(
            identifiers.slice_code_points(
                padded, mention["start"], mention["end"] + 2 * len(padding)
            )
        )
        complete_tokens = let(
            window_tokens, lambda tokens: F.slice(tokens, 2, F.size(tokens) - 2)
        )
        return F.struct(
            mention["start"].alias("start"),
            F.xxhash64(mention["kind"], mention["value"]).alias("entity"),
            _with_generalisations(F.array_distinct(complete_tokens), policy).alias(
                "terms"
            ),
        )

    code_points = identifiers.to_code_points(
        F.concat(F.lit(padding), "rest", F.lit(padding))
    )
    contexts = let(
        code_points,
        lambda padded: F.transform(
            "identifiers", lambda mention: extract_context(padded, mention)
        ),
    )
    return (
        scanned.filter(F.size("identifiers") > 0)
        .select(F.xxhash64("text").alias("text_hash"), F.inline(contexts))
        .groupBy("text_hash", "start", "entity", "terms")
        .agg(F.count("*").alias("copies"))
    )


def _filter_by_mutual_information(
    contexts: DataFrame, doc_freqs: DataFrame, n_docs: int, policy: SanitisationPolicy
) -> DataFrame:
    """Return the terms whose PMI with an entity meets that entity's disclosure threshold, excluding stop words."""
    entity_texts = contexts.select("entity", "text_hash", "copies").distinct()
    entity_counts = aggregate_for_skew_join(
        entity_texts,
        ["entity"],
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("n_texts"),
    )
    cooccurrences = (
        contexts.join(
            entity_counts.filter(F.col("n_texts") >= policy.min_passages), "entity"
        )
        .select(
            "*", F.xxhash64("terms").alias("wording"), F.explode("terms").alias("term")
        )
        .groupBy("entity", "with_entity", "term", "text_hash", "copies")
        .agg(F.min("wording").alias("wording"))
        .groupBy("entity", "with_entity", "term")
        .agg(
            F.sum("copies").alias("with_both"),
            F.count_distinct("wording").alias("n_passages"),
        )
        .filter(
            (F.col("n_passages") >= policy.min_passages)
            & ~F.col("term").isin(sorted(ALL_STOP_WORDS))
        )
    )
    information_content = F.log2(n_docs / F.col("with_entity"))
    pmi = information_content + F.log2(F.col("with_both") / F.col("with_term"))
    is_disclosing = (pmi > 0) & (pmi >= information_content / policy.alpha)
    return (
        cooccurrences.join(doc_freqs, "term")
        .filter(is_disclosing)
        .select("term")
        .distinct()
    )


def _annotate_spans(
    docs: DataFrame, policy: SanitisationPolicy, text_column: str
) -> DataFrame:
    """Return each `row` with its `text` and all sensitive `spans`.

    Term offsets are computed only for texts that contain a disclosing term.
    """
    scanned = _scan_identifiers(docs, policy, text_column).withColumn(
        "text_hash", F.xxhash64("text")
    )
    substitutes_by_text = (
        scanned.select(
            "text_hash", F.explode(_distinct_terms(F.col("rest"))).alias("term")
        )
        .join(find_disclosing_terms(docs, policy, text_column), "term")
        .groupBy("text_hash")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("term", "substitute"))).alias(
                "substitutes"
            )
        )
    )

    def to_term_span(match: Column) -> Column:
        term = F.lower(match["value"])
        return identifiers.span(
            match,
            len(identifiers.PII_TYPES) + 1,
            "term",
            term,
            F.col("substitutes")[term],
        )

    term_spans = F.transform(
        identifiers.matches(F.col("rest"), f"[^{_SEPARATORS}]+"), to_term_span
    )
    disclosing_spans = F.filter(term_spans, lambda span: span["substitute"].isNotNull())
    spans = F.when(
        F.isnotnull("substitutes"),
        F.sort_array(F.concat("identifiers", disclosing_spans)),
    )
    joined = scanned.join(materialize(substitutes_by_text), "text_hash", "left")
    return joined.select(
        "row",
        "text",
        expand_struct(F.struct(F.coalesce(spans, "identifiers").alias("spans"))),
    )
