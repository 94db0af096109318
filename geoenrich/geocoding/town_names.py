"""Fuzzy-match hotels to gazetteer towns by name, tolerating misspellings or a missing country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.text import place_group_key
from geoenrich.operators.joins import skew_join
from geoenrich.sources.storage import materialize

_LISTED_NAME_COLUMNS = ["listed_country", "listed_city"]
_INDEX_PREFIX_LENGTH = 10


def fuzzy_match_towns(
    hotels: DataFrame, gazetteer: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Left-join each hotel to the town closest to its city by edit distance, up to `max_edits`.

    Names are lowercased, trimmed and compared within the hotel's country if it has one. Ties are
    counted in `best_candidates` and broken by highest population, then lowest id.

    Each distinct spelling is matched once, and only against towns that share a deletion variant.
    """
    normalized_hotels = hotels.select(
        "id",
        "city",
        "country",
        *(
            place_group_key(name).alias(f"listed_{name}")
            for name in ("country", "city")
        ),
    )
    spellings = (
        normalized_hotels.select(_LISTED_NAME_COLUMNS)
        .filter(F.col("listed_city") != "")
        .distinct()
    )
    towns = (
        gazetteer.withColumn("name", place_group_key("city"))
        .filter(F.col("name") != "")
        .withColumn(
            "listed_country", F.explode(F.array(place_group_key("country"), F.lit("")))
        )
    )
    candidate_pairs = skew_join(
        spellings.withColumn(
            "remnant", F.explode(_deletion_variants("listed_city", max_edits))
        ),
        towns.withColumn("remnant", F.explode(_deletion_variants("name", max_edits))),
        ["listed_country", "remnant"],
    )
    name_columns = (F.col(name).alias(f"town_{name}") for name in ("city", "country"))
    town = F.struct("place_id", *name_columns)
    precedence = F.struct("population", F.bitwise_not("place_id"))
    matches_by_distance = (
        candidate_pairs.withColumn("edits", F.levenshtein("listed_city", "name"))
        .filter(F.col("edits") <= max_edits)
        .groupBy(*_LISTED_NAME_COLUMNS, "edits")
        .agg(
            F.max_by(town, precedence).alias("town"),
            F.count_distinct("place_id").alias("towns"),
        )
    )
    best_matches = matches_by_distance.groupBy(_LISTED_NAME_COLUMNS).agg(
        F.min(F.struct("edits", "town", "towns")).alias("best")
    )
    return skew_join(
        normalized_hotels,
        materialize(best_matches, "town-matches"),
        _LISTED_NAME_COLUMNS,
        "left",
    ).select(
        *["id", "city", "country", "best.town.*", "best.edits"],
        F.coalesce("best.towns", F.lit(0)).alias("best_candidates"),
    )


def _deletion_variants(column: str, max_deletions: int) -> Column:
    """Return all variants of a name's prefix with up to `max_deletions` characters deleted.

    Two names within that edit distance always share a variant, wherever the edits occur.
    """

    def generate_single_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
        )

    variants = F.array(F.substring(column, 1, _INDEX_PREFIX_LENGTH))
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_single_deletions))
        )
    return variants
