"""Feed streams resume from their checkpoint without double counting; staged runs resume to the same tables."""

import os
import tempfile
import time
from curbflow.plans import stages


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_resume_redoes_what_depends_on_a_new_output(spark, tmp_path, monkeypatch):
    write = lambda name: lambda spark, data_dir, out: spark.range(1).write.mode("overwrite").parquet(os.path.join(out, name))
    inputs = {"a": (), "b": ("a",), "c": ("b",), "d": ()}
    monkeypatch.setattr(stages, "STAGES", [(name, write(name), name, needs) for name, needs in inputs.items()])
    run = lambda **how: {r["name"]: r["status"] for r in stages.run_stages(spark, "", str(tmp_path), **how).collect()}
    assert set(run().values()) == {"done"} and set(run(resume=True).values()) == {"reused"}
    time.sleep(0.01)
    run(only=["a"])  # and the run ends here, before b and c
    assert run(resume=True) == {"a": "reused", "b": "done", "c": "done", "d": "reused"}
