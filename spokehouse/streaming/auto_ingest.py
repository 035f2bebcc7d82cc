"""Load files into the raw tables as they land."""

from pyspark.sql import DataFrame

from spokehouse.functions.times import utc_now
from spokehouse.ingest.loaders import Loader, load_new_files
from spokehouse.sources.landing import LandingFolder
from spokehouse.sources.tables import Warehouse
from spokehouse.sources.versions import WriteId
from spokehouse.streaming.job import StreamJob


def auto_ingest_job(
    warehouse: Warehouse, landing: LandingFolder, loader: Loader
) -> StreamJob:
    """Build the job that ingests new files from one loader's landing folder.

    The checkpoint tracks which files have been seen. Already-loaded paths are checked as well, to handle retried
    batches, hidden files, and files that a catch-up run loaded while the stream was down.
    """

    def process_batch(new_files_df: DataFrame, _: WriteId) -> None:
        listing_df = landing.with_hidden_files(
            new_files_df, loader.feed.folder, loader.suffix
        )
        load_new_files(warehouse, landing, loader, listing_df, utc_now())

    job_name = f"ingest_{loader.feed.name}{loader.suffix}"
    return StreamJob(
        warehouse,
        job_name,
        landing.watch(loader.feed.folder, loader.suffix),
        process_batch,
    )
