"""DataFrame operators. Each takes and returns DataFrames (usable with
``df.transform``); none collects rows to the driver except where it says it
fetches a bounded handful of cut points."""
