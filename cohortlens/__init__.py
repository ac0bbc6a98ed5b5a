"""cohortlens: cohort and learner reporting on Apache Spark.

The library turns learning-platform exports (progress, group rosters), attendance and
survey workbooks, credential records and the export-notification mailbox into a wide
master report, one report per partner group, and a set of audit and summary tables.
Every operator is a plain function from DataFrames to a DataFrame; the jobs in
``cohortlens.plans`` read the input tables from a folder and compose the operators.
"""

DEFAULT_COURSE = "Ethics Cohort 2024"
DEFAULT_PLATFORM = "coursehub"
DEFAULT_DRIVE_PREFIX = "https://files.example.org/drive/"
DEFAULT_SESSION_PREFIX = "TSPS - "
