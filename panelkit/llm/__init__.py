"""Operators that turn a raw corpus into training data for language models.

The rest of the library does not depend on this package. All operators follow these conventions:

* They read only the specified columns. Other columns have no effect, regardless of their names.
  Columns added by an operator overwrite input columns of the same name.
* Null text is treated as an empty string, and long texts are never truncated.
* Rows with a null or duplicate id get no special handling unless documented otherwise.
* Empty input produces an empty result with the usual schema.
"""
