"""Table specifications: columns, types, keys, limits, partitioning, comments.

One `TableSpec` per warehouse table drives DDL, CSV loading and validation,
so the schema is declared once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(23, 8)
RATE = T.DecimalType(14, 8)
SUM_MONEY = T.DecimalType(33, 8)

# Account sides: Cyrillic capital A (asset) and Cyrillic capital Pe (liability).
ASSET = "А"
LIABILITY = "П"
# Currency codes of the rouble (the current ISO code and the legacy one).
ROUBLE_CODES = ("810", "643")


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: int | None = None
    comment: str = ""


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    comment: str = ""
    # Columns a CSV extract is expected to carry (all columns by default).
    mapped: tuple[str, ...] | None = None
    # Slices share files, in which rows are sorted by these columns: takes far less space where rows repeat from slice to slice.
    shared_by: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def mapped_columns(self) -> list[str]:
        return list(self.mapped) if self.mapped else self.column_names

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def length_limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length}

    def mapped_of_type(self, kind) -> list[str]:
        return [n for n in self.mapped_columns if isinstance(self.column(n).dtype, kind)]

    @property
    def date_columns(self) -> list[str]:
        return self.mapped_of_type(T.DateType)

    @property
    def integer_columns(self) -> list[str]:
        return self.mapped_of_type((T.LongType, T.IntegerType))

    @property
    def amount_columns(self) -> list[str]:
        return self.mapped_of_type(T.DecimalType)

    @property
    def text_columns(self) -> list[str]:
        return self.mapped_of_type(T.StringType)


C = Column

FT_BALANCE_F = TableSpec(
    "ds", "ft_balance_f",
    (C("on_date", T.DateType(), False, comment="balance date"),
     C("account_rk", T.LongType(), False, comment="account surrogate key"),
     C("currency_rk", T.LongType(), comment="currency of the balance"),
     C("balance_out", MONEY, comment="closing balance in the account currency")),
    key=("on_date", "account_rk"), comment="source balances")

FT_POSTING_F = TableSpec(
    "ds", "ft_posting_f",
    (C("oper_date", T.DateType(), False, comment="posting date"),
     C("credit_account_rk", T.LongType(), False, comment="credited account"),
     C("debet_account_rk", T.LongType(), False, comment="debited account"),
     C("credit_amount", MONEY, comment="amount in the credited account's currency"),
     C("debet_amount", MONEY, comment="amount in the debited account's currency")),
    comment="double-entry postings, no key")

MD_ACCOUNT_D = TableSpec(
    "ds", "md_account_d",
    (C("data_actual_date", T.DateType(), False, comment="version start, inclusive"),
     C("data_actual_end_date", T.DateType(), False, comment="version end, inclusive"),
     C("account_rk", T.LongType(), False, comment="account surrogate key"),
     C("account_number", T.StringType(), False, 20, "20-digit account number"),
     C("char_type", T.StringType(), False, 1, "side: Cyrillic A asset, Cyrillic P liability"),
     C("currency_rk", T.LongType(), False, comment="account currency"),
     C("currency_code", T.StringType(), False, 3, "numeric ISO currency code")),
    key=("data_actual_date", "account_rk"), comment="accounts, versioned")

MD_CURRENCY_D = TableSpec(
    "ds", "md_currency_d",
    (C("currency_rk", T.LongType(), False),
     C("data_actual_date", T.DateType(), False),
     C("data_actual_end_date", T.DateType()),
     C("currency_code", T.StringType(), max_length=3),
     C("code_iso_char", T.StringType(), max_length=3)),
    key=("currency_rk", "data_actual_date"), comment="currencies, versioned")

MD_EXCHANGE_RATE_D = TableSpec(
    "ds", "md_exchange_rate_d",
    (C("data_actual_date", T.DateType(), False, comment="interval start, inclusive"),
     C("data_actual_end_date", T.DateType(), comment="interval end, inclusive; null is open"),
     C("currency_rk", T.LongType(), False),
     C("reduced_cource", RATE, comment="roubles per unit"),
     C("code_iso_num", T.StringType(), max_length=3)),
    key=("data_actual_date", "currency_rk"), comment="exchange rates to roubles")

# Columns of the chart that extracts do not carry.
LEDGER_EXTRA = (
    *(C(n, T.IntegerType()) for n in (
        "is_resident", "is_reserve", "is_reserved", "is_loan", "is_reserved_assets",
        "is_overdue", "is_interest", "is_rub_only", "is_revaluation", "is_correct")),
    C("pair_account", T.StringType(), max_length=5),
    *(C(n, T.StringType(), max_length=1) for n in (
        "min_term", "min_term_measure", "max_term", "max_term_measure",
        "ledger_acc_full_name_translit")),
)

LEDGER_MAPPED = (
    C("chapter", T.StringType(), max_length=1),
    C("chapter_name", T.StringType(), max_length=16),
    C("section_number", T.IntegerType()),
    C("section_name", T.StringType(), max_length=22),
    C("subsection_name", T.StringType(), max_length=21),
    C("ledger1_account", T.IntegerType()),
    C("ledger1_account_name", T.StringType(), max_length=47),
    C("ledger_account", T.IntegerType(), False),
    C("ledger_account_name", T.StringType(), max_length=153),
    C("characteristic", T.StringType(), max_length=1),
    C("start_date", T.DateType(), False),
    C("end_date", T.DateType()),
)

MD_LEDGER_ACCOUNT_S = TableSpec(
    "ds", "md_ledger_account_s", (*LEDGER_MAPPED, *LEDGER_EXTRA), key=("ledger_account", "start_date"),
    comment="chart of ledger accounts", mapped=tuple(c.name for c in LEDGER_MAPPED))

# Load order of the detail layer.
DETAIL_TABLES = (FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D, MD_CURRENCY_D,
                 MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S)
DETAIL_BY_NAME = {t.name: t for t in DETAIL_TABLES}

ACCOUNT_TURNOVER = TableSpec(
    "dm", "dm_account_turnover_f",
    (C("account_rk", T.LongType()),
     C("credit_amount", MONEY), C("credit_amount_rub", MONEY),
     C("debet_amount", MONEY), C("debet_amount_rub", MONEY),
     C("on_date", T.DateType())),
    partition_by=("on_date",), comment="daily account turnover")

ACCOUNT_BALANCE = TableSpec(
    "dm", "dm_account_balance_f",
    (C("account_rk", T.LongType()),
     C("balance_out", MONEY), C("balance_out_rub", MONEY),
     C("on_date", T.DateType())),
    partition_by=("on_date",), comment="daily account balances", shared_by=("account_rk", "on_date"))

REPORT_MEASURES = [f"{m}_{s}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
                   for s in ("rub", "val", "total")]
REPORT_COLUMNS = ["from_date", "to_date", "chapter", "ledger_account", "characteristic",
                  *REPORT_MEASURES]

F101_ROUND_F = TableSpec(
    "dm", "dm_f101_round_f",
    (C("to_date", T.DateType()),
     C("chapter", T.StringType(), max_length=1),
     C("ledger_account", T.StringType(), max_length=5),
     C("characteristic", T.StringType(), max_length=1),
     *(C(m, MONEY) for m in REPORT_MEASURES),
     C("from_date", T.DateType())),
    partition_by=("from_date",), comment="Form 101 monthly turnover sheet")

ETL_LOGS = TableSpec(
    "logs", "etl_logs",
    (C("log_id", T.LongType(), False),
     C("process_name", T.StringType(), False, 100),
     C("start_time", T.TimestampNTZType(), False),
     C("end_time", T.TimestampNTZType()),
     C("status", T.StringType(), False, 20),
     C("rows_processed", T.LongType()),
     C("error_message", T.StringType())),
    key=("log_id",), comment="audit log of job runs")

QUARANTINE = TableSpec(
    "ds", "quarantine_lines",
    (C("file_name", T.StringType()), C("line_no", T.LongType()), C("target_table", T.StringType()),
     C("column_name", T.StringType()), C("raw_value", T.StringType()), C("reason", T.StringType())),
    comment="landed lines left out of a load, with the reason")

INCREMENTAL_POSTINGS = TableSpec(
    "ds", "ft_posting_f_increments",
    (C("oper_date", T.DateType()), C("credit_account_rk", T.LongType()), C("debet_account_rk", T.LongType()),
     C("credit_amount", MONEY), C("debet_amount", MONEY), C("file_name", T.StringType())),
    partition_by=("file_name",), comment="postings appended file by file")

VIOLATIONS = TableSpec(
    "logs", "violations",
    (C("process_name", T.StringType()), C("found_at", T.TimestampNTZType()), C("rule", T.StringType()),
     C("violation", T.StringType(), comment="the offending row as JSON")),
    comment="every row that made a check stop a job")

LOAD_PROGRESS = TableSpec(
    "logs", "load_progress",
    (C("job", T.StringType()), C("item", T.StringType()), C("rows", T.LongType()),
     C("done_at", T.TimestampNTZType())),
    comment="completed units of restartable jobs")

HOURLY_PEAKS = TableSpec(
    "logs", "hourly_peaks",
    (C("hour", T.TimestampNTZType(), comment="start of the clock hour"),
     C("peak", T.LongType(), comment="most runs under way at one instant")),
    comment="how many runs were under way at once, by clock hour")
