"""LLM training data preparation: archives, filtering, scoring and sequence packing.

Nothing else in statline imports this package. Its operators take DataFrames, and `jobs` applies
them to the tables in a data directory. Unless an operator documents otherwise:

- null text is treated as empty, and a *word* is a run of characters other than ASCII whitespace;
- rows are not assumed to be unique, and a null ID is treated like any other ID;
- empty input produces empty output;
- extra columns, regardless of their names, are ignored, or passed through if the operator
  returns documents.
"""
