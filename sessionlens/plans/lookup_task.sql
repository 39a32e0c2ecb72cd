-- Every task row with the requested id.
SELECT task_id, task_name, create_time, start_time, finish_time, task_type, task_status, task_param FROM tasks WHERE task_id = :task_id
