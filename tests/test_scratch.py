import subprocess
import sys
from pathlib import Path

APPLICATION_SCRIPT = """
import sys

from feelift.session import build_session
from feelift.sources.scratch import new_folder, stage

spark = build_session("staging", {"spark.master": "local[1]", "spark.checkpoint.dir": sys.argv[1]})
stage(spark.range(5), "working-copy").write.parquet(new_folder(spark, "result"))
spark.stop()
"""


def test_application_exit_deletes_only_its_own_staged_data(tmp_path):
    other_job_dir = tmp_path / "working-copy-of-another-job"
    other_job_dir.mkdir()
    # Capturing the output also waits for the JVM to exit, since it inherits the same pipes.
    command = [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=300,
    )
    assert list(tmp_path.rglob("working-copy-*")) == [other_job_dir]
    assert list(tmp_path.glob("*/result-*/*.parquet"))
