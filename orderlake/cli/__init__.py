"""Command-line interface.

Each command is a job that a scheduler can run. It prints its report and exits with status 1 if a
daily batch is rejected or a data test fails.
"""

import logging
from collections.abc import Sequence

from orderlake.cli.arguments import parse_arguments
from orderlake.errors import OrderLakeError
from orderlake.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    spark = build_session(f"orderlake {args.command}", dict(args.conf))
    try:
        args.run(spark, args)
    except OrderLakeError as error:
        log.error("%s", error)
        return 1
    return 0
