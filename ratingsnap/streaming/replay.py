"""Replay existing tables through a streaming job to backfill its output or test restarts."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.sources.files import Folder
from ratingsnap.streaming.runner import StreamJob, read_file_stream
from ratingsnap.workspace import make_temp_path


def replay(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    job_factory: Callable[..., StreamJob],
    num_chunks: int = 3,
) -> DataFrame:
    """Stream the tables through a job in ``num_chunks`` chunks and return its final result table.

    ``job_factory`` receives one stream per table, followed by the output directory. Rows are assigned to chunks
    round-robin, so most arrive out of order. The job stops after each chunk and resumes from its checkpoint.
    """
    root = make_temp_path(spark, "replay")
    folder = Folder(spark, root)
    for table, df in tables.items():
        chunked_df = df.selectExpr(
            "*", f"pmod(monotonically_increasing_id(), {num_chunks:d}) AS lot"
        )
        chunked_df.write.partitionBy("lot").parquet(f"{root}/waiting/{table}")
        folder.make_subfolder(f"arrived/{table}")

    job = job_factory(
        *(
            read_file_stream(spark, f"{root}/arrived/{table}", table)
            for table in tables
        ),
        f"{root}/output",
    )
    state_partitions = max(
        spark.sparkContext.defaultParallelism,
        *(len(df.inputFiles()) for df in tables.values()),
    )
    for chunk_dir in (f"lot={index}" for index in range(num_chunks)):
        for table in tables:
            if folder.holds(f"waiting/{table}/{chunk_dir}"):
                folder.rename(
                    f"waiting/{table}/{chunk_dir}", f"arrived/{table}/{chunk_dir}"
                )
        job.catch_up(state_partitions)
    return job.result.read()
