"""Jobs that validate, release or repair records and publish them for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend import school
from rowmend.operators.gate import ROUTES, add_release_verdict, route_rows_and_copies
from rowmend.operators.impute import choose_fill_strategies, impute_from_strategies
from rowmend.operators.labels import Vocabulary
from rowmend.operators.repair import Repair, repair_until_stable
from rowmend.operators.repair_reports import change_log
from rowmend.operators.vocabulary_learning import learn_vocabulary
from rowmend.sources.bundle import Bundle


def validate_register(raw_df: DataFrame, output_path: str) -> Bundle:
    """Write each row to ``passed`` if it is complete, in range and not a duplicate, otherwise to ``quarantined``."""
    routed_df = route_rows_and_copies(
        school.conform_to_schema(raw_df), school.REQUIRED_COLUMNS, school.RANGE_RULES
    )
    bundle = Bundle(raw_df.sparkSession, output_path)
    with bundle.change(from_scratch=True) as draft:
        draft.append_split(routed_df, F.col("route"), ROUTES)
    return bundle


def release_notes_with_valid_marks(
    raw_df: DataFrame, vocabulary: Vocabulary, output_path: str
) -> Bundle:
    """Repair the register, then write rows with teacher notes and valid marks to ``released``, the rest to ``held``."""
    clean_df = Repair(
        school.conform_to_schema(raw_df), vocabulary, school.REPAIR_SETTINGS
    ).clean
    verdict_df = add_release_verdict(
        clean_df, "teacher_notes", school.REQUIRED_COLUMNS, school.RANGE_RULES
    )
    bundle = Bundle(raw_df.sparkSession, output_path)
    with bundle.change(from_scratch=True) as draft:
        draft.append_split(
            verdict_df,
            F.expr("if(verdict = 'released', 'released', 'held')"),
            ("released", "held"),
        )
    return bundle


def repair_with_log(
    raw_df: DataFrame, vocabulary: Vocabulary, output_path: str
) -> Bundle:
    """Write ``clean_data`` and a ``change_log`` of every capped, imputed or rounded cell."""
    repair = Repair(
        school.conform_to_schema(raw_df), vocabulary, school.REPAIR_SETTINGS
    )
    # The log scans only the few narrow columns that change, so teacher notes are still read and written only once.
    tables = {
        "clean_data": repair.clean,
        "change_log": change_log(repair, ["student_id"]),
    }
    return Bundle(raw_df.sparkSession, output_path).save(tables)


def repair_until_converged(
    raw_df: DataFrame, vocabulary: Vocabulary, output_path: str
) -> Bundle:
    """Repair until the data stops changing, then write ``clean_data`` and store the count in ``notes["passes"]``."""
    clean_df, num_passes = repair_until_stable(
        school.conform_to_schema(raw_df), vocabulary, school.REPAIR_SETTINGS
    )
    bundle = Bundle(raw_df.sparkSession, output_path)
    with bundle.change(from_scratch=True) as draft:
        draft.replace("clean_data", clean_df)
        draft.notes["passes"] = num_passes
    return bundle


def propose_cities(
    records_df: DataFrame, vocabulary: Vocabulary, output_path: str
) -> Bundle:
    """Write each out-of-vocabulary city spelling to ``proposals``, or to ``unresolved`` without a canonical match."""
    unknown_spellings = learn_vocabulary(records_df, "student_id", "city", vocabulary)
    bundle = Bundle(records_df.sparkSession, output_path)
    with bundle.change(from_scratch=True) as draft:
        draft.append_split(
            unknown_spellings,
            F.expr("if(canonical IS NULL, 'unresolved', 'proposals')"),
            ("proposals", "unresolved"),
        )
    return bundle


def impute_daily_batches(feed_df: DataFrame, output_path: str) -> Bundle:
    """Impute missing values with each day's mean or median, and write ``filled_feed`` and the ``decisions``."""
    batched_df = school.with_batch_day(feed_df)
    bundle = Bundle(feed_df.sparkSession, output_path)
    with bundle.change(from_scratch=True) as draft:
        strategies_df = draft.replace(
            "decisions",
            choose_fill_strategies(batched_df, school.MEASURE_COLUMNS, ["batch_day"]),
        )
        draft.replace(
            "filled_feed",
            impute_from_strategies(
                batched_df, strategies_df, school.MEASURE_COLUMNS, ["batch_day"]
            ).drop("batch_day"),
        )
    return bundle
