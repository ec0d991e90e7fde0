"""PII pseudonymization with keyed surrogates, using only built-in Spark functions.

Surrogates preserve the type, script, gender and format of the original, so the text stays natural.
All mentions of an entity map to the same surrogate across the corpus, regardless of formatting, and
no two entities share one. Without the secret, a surrogate cannot be computed from a guessed value.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm import entities
from commitlake.llm.corpus import document_key, text_or_empty
from commitlake.llm.entities import SurrogateInput, dispatch_by_kind, split_characters
from commitlake.operators.dedup import deduplicate_by_key
from commitlake.operators.joins import skew_aware_lookup
from commitlake.sources.scratch import materialize

# After this many collisions, assume the format is exhausted and add one character per retry.
MAX_FORMAT_PRESERVING_ATTEMPTS = 12

_ENTITY_KEY = ["kind", "value"]
_SURROGATE_KEY = ["kind", "surrogate"]


def pseudonymize(documents: DataFrame, secret: str) -> DataFrame:
    """Replace PII in `text` with surrogates and list the kind of each mention in `replaced`.

    Text without PII, including null or empty text, is unchanged. Duplicate rows get identical
    results, and IDs may be null. Any existing `replaced` column is overwritten and all others pass
    through. Empty input returns an empty result. Texts are read twice and shuffled once.

    Spark query plans and event logs expose the secret, so protect them like the secret itself.
    """
    mentions_df = materialize(find_mentions(documents), "mentions")
    entities_df = mentions_df.groupBy(*_ENTITY_KEY).agg(F.count("*").alias("uses"))
    mapped_df = skew_aware_lookup(
        mentions_df, assign_surrogates(entities_df, secret), _ENTITY_KEY, "uses", "left"
    )
    edit = F.struct(
        "position", "kind", F.coalesce(_format_surrogate(), "mention").alias("text")
    )
    edits_df = mapped_df.groupBy("document").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )

    keyed_df = documents.select(document_key(), F.struct("*").alias("row"))
    # Edits grow with the corpus, so use a sort-merge join at every size instead of broadcasting.
    joined_df = keyed_df.join(
        materialize(edits_df, "edits").hint("merge"), "document", "left"
    )
    text = F.col("row.text").cast("string")
    segments = F.split(
        text, entities.build_mention_pattern(entities.extract_name_words(text))
    )
    rewritten_text = F.when(F.isnull("edits"), text).otherwise(
        _interleave(segments, F.col("edits.text"))
    )
    kinds = F.coalesce(F.array_compact("edits.kind"), F.array())
    row = F.col("row").withField("text", rewritten_text).withField("replaced", kinds)
    return joined_df.select(row.alias("row")).select("row.*")


def find_mentions(documents: DataFrame) -> DataFrame:
    """Extract each `mention` with its `kind` and `value`, keyed by `document` and match `position`.

    Each mention is split into `lead`, `body` and `ending`; only the body is replaced. Matches that
    fail validation for their kind, such as a card's check digit, have a null kind and value.
    """
    pattern = entities.build_mention_pattern(
        entities.extract_name_words(text_or_empty())
    )
    matches_df = documents.select(document_key(), "text").select(
        "document",
        F.posexplode(F.regexp_extract_all(text_or_empty(), pattern, 0)).alias(
            "position", "mention"
        ),
    )
    mention = F.col("mention")
    parsed_df = matches_df.distinct().withColumn(
        "kind", entities.classify_mention(mention)
    )
    parsed_df = parsed_df.withColumns(
        {
            "lead": dispatch_by_kind(
                lambda kind: F.regexp_extract(mention, f"^(?:{kind.lead})", 0)
            ),
            "ending": dispatch_by_kind(
                lambda kind: F.regexp_extract(mention, f"(?:{kind.ending})$", 0)
            ),
        }
    )
    prefix_len = F.length("lead")
    suffix_len = F.length("ending")
    parsed_df = parsed_df.withColumn(
        "body",
        mention.substr(prefix_len + 1, F.length(mention) - prefix_len - suffix_len),
    )
    normalized_value = F.lower(
        dispatch_by_kind(lambda kind: F.translate("body", kind.separators, ""))
    )
    validated_df = parsed_df.withColumn("value", normalized_value).withColumn(
        "is_valid", dispatch_by_kind(lambda kind: kind.is_valid(F.col("value")))
    )
    valid_key_cols = {
        name: F.when(F.col("is_valid"), F.col(name)) for name in _ENTITY_KEY
    }
    return validated_df.withColumns(valid_key_cols).drop("is_valid")


def assign_surrogates(entities_df: DataFrame, secret: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct `kind` and `value`.

    A candidate collides if it equals a detected entity's value or an assigned surrogate. Ties
    between equal candidates go to the smallest value. Only unassigned entities are retried, so each
    pass is much smaller than the last. Given names are permuted instead, so one may map to another
    detected name.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    entities_df = materialize(entities_df.filter(F.col("kind").isNotNull()), "entities")
    message = F.concat_ws("\0", "kind", "value", F.col("attempt").cast("string"))
    seed = entities.hmac_sha256(secret.encode(), message)
    candidate = _generate_candidate(
        SurrogateInput(secret.encode(), F.col("value"), F.col("seed"), F.col("attempt"))
    )

    reserved_df = (
        entities_df.filter(~dispatch_by_kind(lambda kind: kind.is_permuted))
        .select(*_ENTITY_KEY)
        .toDF(*_SURROGATE_KEY)
    )
    pending_df, assigned_dfs = entities_df, []
    for attempt in count():
        seeded_df = pending_df.withColumn("attempt", F.lit(attempt)).withColumn(
            "seed", seed
        )
        candidates_df = materialize(
            seeded_df.select(*entities_df.columns, candidate), "proposals"
        )
        available_df = candidates_df.join(reserved_df, _SURROGATE_KEY, "left_anti")
        assigned_dfs.append(
            materialize(deduplicate_by_key(available_df, _SURROGATE_KEY), "surrogates")
        )
        pending_df = materialize(
            pending_df.join(assigned_dfs[-1], _ENTITY_KEY, "left_anti"), "entities"
        )
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)
        reserved_df = reserved_df.union(assigned_dfs[-1].select(*_SURROGATE_KEY))


def _generate_candidate(inputs: SurrogateInput) -> Column:
    last_alnum = F.regexp_extract(inputs.value, r"([\p{L}\p{N}])[^\p{L}\p{N}]*$", 1)
    padding = F.repeat(
        F.rpad(last_alnum, 1, "0"), inputs.attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1
    )
    suffix = entities.scramble(padding, F.reverse(inputs.seed))
    return F.concat(
        dispatch_by_kind(lambda kind: kind.surrogate(inputs)), suffix
    ).alias("surrogate")


def _format_surrogate() -> Column:
    """Format `surrogate` with the mention's separators, capitalization, `lead` and `ending`."""
    body = F.col("body")
    surrogate = F.col("surrogate")

    def restore_separators(kind: entities.EntityKind) -> Column:
        if not kind.separators:
            return surrogate
        return _interleave(
            F.split(body, f"[^{kind.separators}]"), split_characters(surrogate)
        )

    cased_chars = F.zip_with(
        split_characters(body),
        split_characters(dispatch_by_kind(restore_separators)),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return F.concat("lead", F.array_join(cased_chars, ""), "ending")


def _interleave(left: Column, right: Column) -> Column:
    """Interleave two string arrays, starting with `left`, and concatenate the result."""
    pairs = F.zip_with(left, right, lambda x, y: F.concat_ws("", x, y))
    return F.array_join(pairs, "")
