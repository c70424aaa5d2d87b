"""Print the latest run's failing test rules and exit with its status.

    python -m strata.report /path/to/event_log

The exit status is 0 when all rules passed, and 1 when one failed or none was logged.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from strata.operators import run_log
from strata.session import build_session


def report(spark: SparkSession, log_path: str) -> int:
    found = run_log.expectation_failure_gate(run_log.read_event_log(spark, log_path)).first()
    if found is None or found["verdict"] == run_log.NO_RECORDS:
        print("The latest run logged no test rules.")
        return 1
    for name in found["failed_rules"]:
        print(f"failed: {name}")
    print(f"Run {found['update_id']}: {found['verdict']}")
    return found["exit_code"]


if __name__ == "__main__":
    if len(sys.argv) != 2:
        sys.exit(__doc__)
    sys.exit(report(build_session("strata-report"), sys.argv[1]))
