"""End-to-end jobs that take paths and are run by the CLI.

For jobs on text files, ``pattern`` is a file, directory or glob. Malformed lines are excluded from
the result. They are written to the ``quarantine`` table if one is given, or else counted in a warning.
With ``strict``, any malformed line fails the job. Each job reads and parses its input only once.
"""
