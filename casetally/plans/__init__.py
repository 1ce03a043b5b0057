"""Batch jobs, grouped by subject area.

Every job is a function `job(spark, source, *, options)` that returns a DataFrame; see
`casetally.sources.tables` for the supported sources. Unless a job documents otherwise:

- it uses official lines only and does not deduplicate them;
- sums ignore nulls, and credit notes keep their stored negative sign;
- strings are compared exactly, and null keys form their own group;
- `mes` is the stored month, which can differ from the month of the sale date for late lines.

A job's `period` filters the fact table before any other processing. Jobs that need history from
before the period, such as `customer_lifecycle`, do not accept one.

A `.sql` file next to a job is its DuckDB reference query, and the tests compare the two results.
"""
