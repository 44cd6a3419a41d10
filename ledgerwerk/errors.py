"""Errors raised when input data breaks a rule a job depends on."""


class LedgerCheckError(RuntimeError):
    """A validation step found rows that stop the job; nothing was written.

    The text names a few of them; `violations` is a DataFrame of all, if the check has one.
    """

    def __init__(self, message: str, examples: list | None = None, violations=None):
        self.rule, self.violations = message, violations
        self.examples = list(examples or [])
        text = message
        if self.examples:
            text += "; e.g. " + "; ".join(str(e) for e in self.examples)
        super().__init__(text)


def fail_if_any(df, message: str, sample: int = 5) -> None:
    """Raise LedgerCheckError when `df` has rows.

    Only `sample` rows ever reach the Spark driver, so the check is safe on a
    violation set of any size.  The error carries `df`, from which a job stores them all.
    """
    rows = df.limit(sample).collect()
    if rows:
        raise LedgerCheckError(message, [r.asDict() for r in rows], df)
