"""The folder structure of a loss report, and writers that save its tables as numbered files.

<prefix>_<country>_<currency>_Losses/<kind>/<level>/<perspective>/
    <prefix>_<country>_<currency>_<kind>_<level>_<perspective>_<n>.parquet
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.layouts import EP_LOB, REPORT_TABLES, Layout, lowercase_layout
from stormledger.operators.tables import conform_to_schema
from stormledger.sources.file_tasks import rename_files
from stormledger.sources.files import (
    FileSystemClient,
    file_name,
    parent_folder,
    require_replaceable,
)
from stormledger.sources.footers import read_footer_schema
from stormledger.sources.parquet import MILLISECONDS, read_with_schema, write_parquet
from stormledger.sources.publishing import VersionedFolder, staged_overwrite

REPORT_PREFIX = "REPORT"
REPORT_CURRENCY = "EUR"
LOB_ID_SPELLINGS = ("LobId", "LobID")


def report_name(
    country: Column, prefix: str = REPORT_PREFIX, currency: str = REPORT_CURRENCY
) -> Column:
    """Return the report name for each country, or null if the country is null."""
    return F.concat(F.lit(f"{prefix}_"), country, F.lit(f"_{currency}_Losses"))


@dataclass(frozen=True)
class ReportTable:
    """The folder for one report table. Each write fully replaces the output of any previous run.

    Staging folders and archived versions are stored in `output`, outside the report.
    """

    path: str
    stem: str
    output: str

    def write(
        self, df: DataFrame, layout: Layout, use_report_names: bool = True
    ) -> None:
        """Write one file per partition, numbered from 0, preserving sort order across files.

        If `use_report_names` is false, Spark's part file names are kept, which avoids a copy per file on object stores.
        """
        spark = df.sparkSession
        with self._writing(conform_to_schema(df, layout)) as folder:
            if use_report_names:
                parts = FileSystemClient(spark, folder).find(folder, "part-*")
                rename_files(
                    spark,
                    {
                        part: self._file(parent_folder(part), n)
                        for n, part in enumerate(parts)
                    },
                )

    def write_split(
        self, df: DataFrame, layout: Layout, file_no: Column, order_by: Sequence[Column]
    ) -> None:
        """Write one sorted file for each value of `file_no`. Only suitable when every output file is small."""
        sorted_df = (
            df.withColumn("file_no", file_no)
            .repartition("file_no")
            .sortWithinPartitions("file_no", *order_by)
        )
        with self._writing(
            conform_to_schema(sorted_df, {**layout, "file_no": "bigint"}), ["file_no"]
        ) as folder:
            fs = FileSystemClient(df.sparkSession, folder)
            parts = {
                part: parent_folder(part).rpartition("/file_no=")
                for part in fs.find(folder, "*=*/part-*")
            }
            rename_files(
                df.sparkSession,
                {
                    part: self._file(table_path, int(n))
                    for part, (table_path, _, n) in parts.items()
                },
            )
            for part in parts:
                fs.remove_empty_folder(parent_folder(part))

    def read(self, spark: SparkSession, layout: Layout) -> DataFrame:
        """Read the table with lowercase column names."""
        return read_with_schema(spark, self.path, layout).toDF(
            *lowercase_layout(layout)
        )

    def files(self, spark: SparkSession) -> dict[int, str]:
        """Return the table's file paths, keyed by file number."""
        paths = FileSystemClient(spark, self.path).starting_with(
            f"{self.path}/{self.stem}_"
        )
        return {
            int(path.removesuffix(".parquet").rpartition("_")[2]): path
            for path in paths
        }

    @contextmanager
    def _writing(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Iterator[str]:
        """Write the DataFrame and yield its folder, so that files can be renamed before the table is published."""
        file_pattern = rf"{re.escape(self.stem)}_-?[0-9]+\.parquet"
        with staged_overwrite(
            df.sparkSession, self.path, file_pattern, f"{self.output}/.{self.stem}"
        ) as folder:
            write_parquet(df, folder, partition_by, MILLISECONDS, marker=False)
            yield folder

    def _file(self, folder: str, number: int) -> str:
        return f"{folder}/{self.stem}_{number}.parquet"


@dataclass(frozen=True)
class ReportFolder:
    """The location of one country's report under an output folder.

    `ep_lob_id` names the line-of-business id column in the exceedance files; some consumers expect LobID.
    `place` overrides the path for a version that is not at the published location, such as a staged one.
    """

    output: str
    country: str = "ALL"
    prefix: str = REPORT_PREFIX
    currency: str = REPORT_CURRENCY
    ep_lob_id: str = LOB_ID_SPELLINGS[0]
    place: str | None = None

    def __post_init__(self) -> None:
        if re.search(r"[/\\:\x00-\x1f]", self.name):
            raise ValueError(f"{self.name!r} cannot be the name of a folder")
        if self.ep_lob_id not in LOB_ID_SPELLINGS:
            raise ValueError(
                f"the id of a line is spelled {' or '.join(LOB_ID_SPELLINGS)}, not {self.ep_lob_id!r}"
            )

    @classmethod
    def published_at(cls, spark: SparkSession, path: str) -> ReportFolder:
        """Return the report published at `path`, inferring its name components and LOB id column spelling."""
        fs = FileSystemClient(spark, path)
        current_path = VersionedFolder(spark, path).current()
        name_match = re.fullmatch(
            "([^_]*)_(.*)_([^_]*)_Losses", file_name(fs.qualified(path))
        )
        if not name_match or not fs.find(current_path, "*/*/*/*.parquet"):
            raise FileNotFoundError(f"there is no report in {path}")
        prefix, country, currency = name_match.groups()
        ep_columns = [
            read_footer_schema(spark, file).names
            for file in fs.find(current_path, "EP/Lob/*/*.parquet")[:1]
        ]
        ep_lob_id = next(
            (
                name
                for names in ep_columns
                for name in names
                if name in LOB_ID_SPELLINGS
            ),
            LOB_ID_SPELLINGS[0],
        )
        return cls(
            parent_folder(fs.qualified(path)), country, prefix, currency, ep_lob_id
        )

    @contextmanager
    def new_issue(self, spark: SparkSession) -> Iterator[ReportFolder]:
        """Yield an empty staged report that fully replaces the published version if the block succeeds."""
        require_replaceable(
            spark, self.path, "|".join(kind for kind, _ in REPORT_TABLES)
        )
        with VersionedFolder(spark, self.path).draft() as staging_path:
            yield replace(self, place=staging_path)

    @property
    def ep_lob_layout(self) -> Layout:
        return {
            self.ep_lob_id if name in LOB_ID_SPELLINGS else name: dtype
            for name, dtype in EP_LOB.items()
        }

    @property
    def name(self) -> str:
        return f"{self.prefix}_{self.country}_{self.currency}_Losses"

    @property
    def path(self) -> str:
        return self.place or f"{self.output}/{self.name}"

    def leaf(self, kind: str, level: str, perspective: str) -> ReportTable:
        return ReportTable(
            path=f"{self.path}/{kind}/{level}/{perspective}",
            stem=f"{self.prefix}_{self.country}_{self.currency}_{kind}_{level}_{perspective}",
            output=self.output,
        )
