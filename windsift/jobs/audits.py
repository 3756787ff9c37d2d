"""Data quality checks that new histories must pass before they replace the stored ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.storage.table import AuditFn


class AuditError(Exception):
    """Raised when new histories fail an audit. The data has been written but not committed."""


def row_loss_audit(previous_df: DataFrame, max_loss_ratio: float) -> AuditFn:
    """Build an audit that fails if the new histories lose more than `max_loss_ratio` of the rows in `previous_df`.

    A partially loaded source table raises no error and silently produces incomplete histories. Losses are
    computed per generator and then summed, so growth in other generators cannot mask them.
    """

    def audit(new_df: DataFrame) -> None:
        old_counts_df = previous_df.groupBy("gen_id").agg(F.count("*").alias("before"))
        new_counts_df = new_df.groupBy("gen_id").agg(F.count("*").alias("after"))
        row_loss = F.greatest(F.col("before") - F.zeroifnull("after"), F.lit(0))
        n_lost, n_total = (
            old_counts_df.join(new_counts_df, "gen_id", "left")
            .agg(F.sum(row_loss), F.sum("before"))
            .first()
        )
        if n_total and n_lost > max_loss_ratio * n_total:
            raise AuditError(
                f"The new histories lack {n_lost} of {n_total} rows, more than the allowed {max_loss_ratio:.1%}"
            )

    return audit
