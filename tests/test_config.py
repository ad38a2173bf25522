"""Session settings: those of a launcher win."""

import os
import subprocess
from pathlib import Path

import pyspark

SCRIPT = """
from tripkit.config import build_session
spark = build_session(master="local[1]", shuffle_partitions=3)
print("found", spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions"),
      spark.conf.get("spark.ui.enabled"))
"""


def test_launcher_settings_win(tmp_path):
    script = tmp_path / "settings.py"
    script.write_text(SCRIPT)
    submit = Path(pyspark.__file__).parent / "bin" / "spark-submit"
    launcher = ["--master", "local[2]", "--conf", "spark.sql.shuffle.partitions=17", "--conf", "spark.ui.enabled=false"]
    environment = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_")}
    environment["PYTHONPATH"] = str(Path(__file__).parents[1])
    done = subprocess.run([submit, *launcher, script], env=environment, capture_output=True, text=True, timeout=300)
    assert "found local[2] 17 false" in done.stdout, done.stderr[-2000:]
