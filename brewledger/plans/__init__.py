"""The operators wired to tables.

`Warehouse` and `Insights` say what each model is built from. The other modules hold the jobs: functions of a session
and a folder of raw tables that return a DataFrame. Jobs that write also take an `output_dir`; without one they write
to a scratch folder that lasts as long as the application.
"""
