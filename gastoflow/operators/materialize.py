"""Materialise an intermediate result once so later steps reuse it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gastoflow.session import use_checkpoint_dir, warehouse_root


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared ``spark.checkpoint.dir``.

    This cuts its lineage, so a lost executor does not recompute it.  Without a
    configured folder the checkpoint goes below the warehouse, which all
    executors share as well.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        use_checkpoint_dir(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{warehouse_root(df.sparkSession)}/_checkpoints")
    return df.checkpoint(eager=True)
