"""Named jobs over a data folder.

Every public job takes ``(spark, data_dir)``, reads the tables of that folder, runs the operators
and returns a lazy DataFrame. Jobs whose purpose includes a written report also write it, into
``out_dir`` when given, else into a run folder under the session's checkpoint folder.
"""
