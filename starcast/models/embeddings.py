"""User and business embeddings that predict a rating as their dot product plus two offsets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.models.id_codes import IdCodes
from starcast.models.offsets import OFFSET_PENALTY, Offsets, solve_offsets
from starcast.operators.joins import lookup_join
from starcast.operators.ratings import current_ratings
from starcast.schema import PAIR_KEY
from starcast.session import map_concurrently
from starcast.sources.stored_table import StoredTable
from starcast.storage import materialize

# Vectors are fitted to the residuals of the offsets, so the offsets need not fully converge.
COARSE_OFFSET_TOLERANCE = 0.5


@dataclass(frozen=True)
class Residuals:
    """Offsets for the current rating matrix, and materialized residual ``rows`` to fit vectors to.

    The ids in both are encoded with ``codes``.
    """

    codes: IdCodes
    offsets: Offsets
    rows: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, codes: IdCodes, *extra_exprs: str) -> Residuals:
        """Compute each rating's ``residual``, plus ``extra_exprs`` evaluated on the raw ids."""
        current_df = current_ratings(ratings).selectExpr(
            *PAIR_KEY, "stars", *extra_exprs
        )
        encoded_df = materialize(codes.encode(current_df))
        offsets = solve_offsets(
            encoded_df, codes, OFFSET_PENALTY, COARSE_OFFSET_TOLERANCE
        )
        return cls(codes, offsets, materialize(offsets.residuals(encoded_df)))


@dataclass(frozen=True)
class Embeddings:
    """Two tables of id, ``offset`` and ``vector``. The business offsets include the mean rating."""

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def combine(
        cls, offsets: Offsets, users: DataFrame, businesses: DataFrame
    ) -> Embeddings:
        """Join the offsets to the user and business tables of id and ``vector``."""
        offset_with_mean = offsets.mean + F.col("business_offset")
        return cls(
            users.join(offsets.users, "user_id").withColumnRenamed(
                "user_offset", "offset"
            ),
            businesses.join(offsets.businesses, "business_id").select(
                "business_id", "vector", offset_with_mean.alias("offset")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Embeddings:
        """Read the tables that were last saved in ``folder``."""
        return cls(
            *(StoredTable(spark, path).read() for path in _get_vector_paths(folder))
        )

    def decoded(self, codes: IdCodes) -> Embeddings:
        """Return the embeddings with their ``codes`` decoded to the original ids."""
        return Embeddings(*map(codes.decode, (self.users, self.businesses), PAIR_KEY))

    def save(self, folder: str) -> Embeddings:
        """Write both tables to ``folder`` and return the reloaded embeddings."""
        spark = self.users.sparkSession
        tables = dict(zip(_get_vector_paths(folder), (self.users, self.businesses)))
        map_concurrently(
            spark, lambda path: StoredTable(spark, path).replace(tables[path]), tables
        )
        return self.load(spark, folder)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``pairs``; it is null if either id has no vector."""
        joined_df = pairs
        for side, table in (("user", self.users), ("business", self.businesses)):
            lookup_df = table.selectExpr(
                f"{side}_id", f"struct(offset, vector) AS {side}"
            )
            joined_df = lookup_join(joined_df, lookup_df, f"{side}_id")
        products = "zip_with(user.vector, business.vector, (x, y) -> double(x) * y)"
        dot_product = f"aggregate({products}, 0D, (total, product) -> total + product)"
        prediction = f"user.offset + business.offset + {dot_product} AS prediction"
        return joined_df.selectExpr(*pairs.columns, prediction)


def _get_vector_paths(folder: str) -> tuple[str, str]:
    return f"{folder}/user_vectors", f"{folder}/business_vectors"
