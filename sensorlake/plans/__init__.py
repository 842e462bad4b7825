"""Composed jobs: each takes a session and the folder holding the input tables
(``sensor_log``, ``sensor_rules``, ``submissions``, ``outbox_readings``) and
returns its result as a DataFrame.  Jobs that write zones or result folders do
so below the shared folder named by ``spark.checkpoint.dir`` unless given an
output folder."""
