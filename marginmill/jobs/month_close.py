"""Record each month's figures as of month-end close, along with any later restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.operators import history
from marginmill.operators.cleansing import get_valid_rows
from marginmill.scratch import materialize, scratch_scope, overwrite_table
from marginmill.session import disk_saving_mode
from marginmill.sources.extracts import Extracts


def restate_months(
    extracts: Extracts, output_dir: str, close_day: int = 6
) -> DataFrame:
    """Replace ``<target>/months``, which is returned, and ``<target>/restated_lines``, the lines behind it.

    Closed figures follow from the rows' stamps alone, so running this again on later extracts leaves them as they are.
    """
    valid_dfs = {
        source: get_valid_rows(raw_df, source) for source, raw_df in extracts.items()
    }
    lines_df = history.get_closed_and_current_lines(valid_dfs, close_day)
    with scratch_scope(lines_df.sparkSession), disk_saving_mode(lines_df.sparkSession):
        lines_df = materialize(lines_df)
        comparison_df = materialize(
            history.compare_with_close(
                lines_df.filter("is_closed"), lines_df.filter("is_current")
            )
        )
        overwrite_table(
            comparison_df.filter(F.isnotnull("change")), f"{output_dir}/restated_lines"
        )
        return overwrite_table(
            history.restatement_by_month(comparison_df), f"{output_dir}/months"
        )
