"""Error reporting for jobs. Logs show a summary; the full records are always written to a table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

logger = logging.getLogger("snaptrain")


class JobError(RuntimeError):
    """Raised when a job has written all its results but some of them are failures."""


def report(errors: DataFrame, description: str, strict: bool = False) -> None:
    """Log the count and up to two examples of any `errors`, then raise `JobError` if `strict`."""
    row = struct("*")
    n_errors, *examples = errors.select(count("*"), F.min(row), F.max(row)).first()
    if not n_errors:
        return
    examples_text = ", ".join(
        dict.fromkeys(str(example.asDict()) for example in examples)
    )
    message = f"{description}: {n_errors}, such as {examples_text}"
    logger.error(message)
    if strict:
        raise JobError(message)
