"""Test model fitting on executors without the package installed, using a separate Spark session."""

import os
import subprocess
import sys
from pathlib import Path

import panelkit

DRIVER_SCRIPT = """
import sys
from importlib.util import find_spec

sys.path.append(sys.argv[1])
from panelkit.models.ensemble import TreeEnsemble
from panelkit.models.forest import RandomForest
from panelkit.models.gradient import GradientBoosting
from panelkit.session import build_session
from tests.models.examples import planted, score_matrix

spark = build_session(master="local[2]", settings={"spark.sql.shuffle.partitions": "2"})
assert spark.sparkContext.range(1).map(lambda _: find_spec("panelkit")).collect() == [None]
data = planted(100, seed=0)
train, test = data.training_set(spark), data.rows(spark)
for model in (RandomForest(2, 2), GradientBoosting(2, 2)):
    assert len(score_matrix([model], train, test)) == 100
    assert TreeEnsemble.fit(model, train).explain(test, list("abcdefg")).count() == 100
"""


def test_tree_models_fit_and_explain_without_package_on_executors(tmp_path):
    command = [
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        str(Path(panelkit.__file__).parents[1]),
    ]
    env = os.environ | {"PYTHONPATH": ""}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=600
    )
    assert result.returncode == 0, result.stderr.decode()[-3000:]
