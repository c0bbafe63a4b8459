"""The creditor's positional feed (``col_1``..``col_56``): stage classification, the
assignment load with its three upload sheets, repair of shifted records, the upload
sheet layout and the packed active-lines list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import money
from ..functions.stages import feed_stage, refine_stage, segment_by_parity
from ..functions.text import clean_account
from ..operators.reshape import pack_lines, split_packed
from ..tables import FEED_COLUMNS, require_columns

VALID_LINE_STATES = ["ACTIVADA", "DESACTIVADA"]
LINE_COLUMNS = [f"col_{i}" for i in range(52, 57)]
SHEET_COLUMN = "sheet"


def stage_classification(assignment: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stage and refined stage of every feed and snapshot row (``table`` names the source)."""
    def classify(df: DataFrame, name: str, has_date: bool) -> DataFrame:
        stage = feed_stage()
        return df.select(
            F.lit(name).alias("table"), "col_1", "col_2", "col_3",
            (F.col("col_57") if has_date else F.lit(None).cast("string")).alias("col_57"),
            stage.alias("stage"),
            refine_stage(stage, F.col("col_3"), F.col("col_12")).alias("refined"))
    return classify(assignment, "assignment", False).unionByName(classify(snapshots, "snapshots", True))


def sheet_of(stage: Column, source: Column) -> Column:
    """Upload sheet of a classified row; NULL stages reach no sheet."""
    return (F.when(stage == "Castigo", F.when(source == "ASCARD", "Castigo_ASCARD").otherwise("Castigo_multiorigen"))
            .when(stage.isNotNull(), "different"))


def assignment_load(assignment: DataFrame) -> DataFrame:
    """The classified feed: stage, clean account, formatted debt, segment and band, with
    the upload sheet of each row. One pass serves all three sheets."""
    require_columns(assignment, FEED_COLUMNS, "assignment")
    stage = feed_stage()
    balance = money.parse_decimal(F.col("col_9"))
    rows = assignment.select(
        *[F.col(f"col_{i}") for i in range(1, 52)],
        pack_lines(LINE_COLUMNS).alias("col_52"),
        stage.alias("col_53"),
        clean_account(F.col("col_2"), ".-").alias("col_54"),
        money.format_thousands(money.truncate_amount(balance)).alias("col_55"),
        segment_by_parity(F.col("col_42")).alias("col_56"),
        money.debt_band(balance).alias("col_57"),
    )
    rows = rows.withColumn(SHEET_COLUMN, sheet_of(F.col("col_53"), F.col("col_3")))
    return rows.filter(F.col(SHEET_COLUMN).isNotNull()).select(SHEET_COLUMN, *[f"col_{i}" for i in range(1, 58)])


def repair_shifted_rows(assignment: DataFrame) -> DataFrame:
    """Records whose tail was pushed into ``col_17`` (it holds ``;`` and ``col_18`` is
    NULL) are split back into ``col_17``..``col_56``; ``accepted`` tells whether the line
    status is then valid."""
    require_columns(assignment, FEED_COLUMNS, "assignment")
    shifted = F.col("col_17").contains(";") & F.col("col_18").isNull()
    pieces = F.split(F.col("col_17"), ";", -1)
    cols = []
    for i in range(1, 57):
        name = f"col_{i}"
        if i < 17:
            cols.append(F.col(name))
        else:
            cols.append(F.when(shifted, F.get(pieces, i - 17)).otherwise(F.col(name)).alias(name))
    repaired = assignment.select(*cols)
    return repaired.withColumn("accepted", F.coalesce(F.col("col_21").isin(*VALID_LINE_STATES), F.lit(False)))


def upload_sheet(repaired: DataFrame) -> DataFrame:
    """The 51-column upload sheet of accepted records: columns 1-18, the e-mail (51),
    four blanked phones (47-50), a blank scoring column, 19-43, blanked 44, and the account again."""
    rows = repaired.filter(F.col("accepted"))
    blank = F.lit("")
    out = ([F.col(f"col_{i}") for i in range(1, 19)] + [F.col("col_51")] + [blank] * 4 + [blank]
           + [F.col(f"col_{i}") for i in range(19, 44)] + [blank] + [F.col("col_2")])
    return rows.select(*[c.alias(f"c{n}") for n, c in enumerate(out, start=1)])


def split_packed_lines(assignment: DataFrame, k: int = 5) -> DataFrame:
    """The packed active-lines list (``col_52``..``col_56`` joined by ',') split back into ``line1``..``line5``."""
    packed = pack_lines(LINE_COLUMNS)
    rows = assignment.select("col_1", "col_2", packed.alias("packed"))
    return rows.select("col_1", "col_2", "packed",
                       *[c.alias(f"line{i}") for i, c in enumerate(split_packed(F.col("packed"), k), start=1)])
