"""Text preprocessing for language model training: filtering, deduplication, mixing, sharding and token files.

The rest of the library does not depend on this package. Words are delimited by ASCII whitespace unless an operator
documents otherwise. Operators that return their input rows pass all other columns through, regardless of name; an
input column is only overwritten if it has the same name as an output column.
"""
