"""Text corpus preprocessing for language-model training.

Nothing else in the library depends on this package. Its operators take and return DataFrames;
`casetally.llm.jobs` applies each of them to the tables in a folder.
"""
