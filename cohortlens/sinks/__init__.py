"""Writers of the published outputs: CSV snapshots, Parquet tables, partner reports.

Outputs are versioned: each run writes a new ``run=<id>`` folder and then appends its
id to the output's run log.  Readers take the newest logged run, so a run that fails
half-way is never seen, and no run deletes what an earlier one wrote.
"""
