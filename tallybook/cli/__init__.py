"""Command-line interface: ``python -m tallybook COMMAND WAREHOUSE ...``.

Exit status: 0 on success, 1 if the job was rejected or failed, 2 for a usage error, and 3 if the job
ran and found something that needs manual review, such as drift or failed records.
"""

import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallybook.cli import billing, crm, events, maintenance
from tallybook.cli.commands import FAILED, OK, Call, build_parser
from tallybook.errors import TallybookError
from tallybook.session import get_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    groups = (maintenance.commands, events.commands, billing.commands, crm.commands)
    args = build_parser(__doc__, groups).parse_args(argv)
    spark = spark or get_session()
    try:
        return args.run(Call(spark, args)) or OK
    except (TallybookError, PySparkException, ValueError) as error:
        print(f"tallybook: {error}", file=sys.stderr)
        return FAILED
