"""Check that the documented jobs exactly match the job catalog."""

import re
from pathlib import Path

from medroster.catalog import find_jobs

JOB_GUIDE = Path(__file__).parents[1] / "docs" / "jobs.md"


def test_every_job_is_documented_exactly_once():
    documented_jobs = re.findall(
        r"^### `(\w+)`$", JOB_GUIDE.read_text(encoding="utf-8"), re.MULTILINE
    )
    assert sorted(documented_jobs) == sorted(find_jobs())
