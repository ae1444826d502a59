"""DuckDB SQL implementations of the job monitoring queries."""

from quotelake.functions.sql import as_int

JOB_OUTCOMES = """(
WITH parsed AS (
  SELECT DISTINCT message_id, body ->> 'taskId' AS task_id, body ->> 'status' AS status,
         try_strptime(body ->> 'endTime', '%Y-%m-%dT%H:%M:%S.%f') AS end_time, body ->> 'taskFailReason' AS reason
  FROM (SELECT message_id, try_cast(body AS JSON) AS body FROM job_reports)),
reports AS (
  SELECT *, list_position(['FAILED', 'FAILED_OUTPUT_EMPTY', 'COMPLETED', 'RUNNING'], status) AS gravity,
         count(*) FILTER (status = 'RUNNING') OVER job AS attempts,
         max(end_time) FILTER (status = 'RUNNING') OVER job AS started_at,
         max(end_time) FILTER (status = 'COMPLETED') OVER job AS completed_at,
         max(end_time) OVER job AS last_report_at
  FROM parsed WHERE task_id IS NOT NULL AND end_time IS NOT NULL AND gravity IS NOT NULL
  WINDOW job AS (PARTITION BY task_id))
SELECT task_id, status AS outcome, attempts, started_at, completed_at, last_report_at,
       if(gravity <= 2, reason, NULL) AS fail_reason
FROM reports WHERE started_at IS NULL OR end_time >= started_at
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY gravity, end_time DESC, message_id DESC) = 1)"""

UNFINISHED_OUTPUTS = f"""
WITH latest AS (
  SELECT *, count(*) OVER (PARTITION BY output_path) AS launches FROM job_requests WHERE output_path IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY output_path ORDER BY submitted_at DESC, request_id DESC) = 1)
SELECT output_path, request_id, job_id, job_type, coalesce(o.outcome, 'NOT_STARTED') AS outcome, launches
FROM latest LEFT JOIN {JOB_OUTCOMES} o ON task_id = job_id
WHERE o.outcome IS DISTINCT FROM 'COMPLETED'
"""

RUN_STATISTICS = f"""
WITH launched AS (
  SELECT job_id, job_type, {as_int("spark_cpu")} AS cpu, {as_int("spark_ram")} AS ram FROM job_requests
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY request_id DESC) = 1)
SELECT job_type, if(cpu IS NULL OR ram IS NULL, 4, floor(cpu / 1024))::INTEGER AS cores, count(*) AS jobs,
       count(*) FILTER (outcome = 'COMPLETED') AS completed, count(*) FILTER (outcome LIKE 'FAILED%') AS failed,
       median((epoch_us(completed_at) - epoch_us(started_at)) / 1e6) FILTER (outcome = 'COMPLETED') AS median_seconds
FROM launched JOIN {JOB_OUTCOMES} ON task_id = job_id
GROUP BY job_type, cores
"""

REJECTED_REQUESTS = """
SELECT request_id, job_id, job_type, submitted_at, list_filter([
         if(job_type IN ('rawDataIngest', 'cleanDataIngest', 'curatedDataIngest'), NULL, 'job_type'),
         if(try_cast(job_id AS UUID)::TEXT = lower(job_id), NULL, 'job_id'),
         if(job_type IN ('rawDataIngest', 'cleanDataIngest') AND (input_path > '') IS NOT TRUE, 'input_path', NULL),
         if(output_path > '', NULL, 'output_path'),
         if(reply_queue > '', NULL, 'reply_queue')], lambda fault: fault IS NOT NULL) AS faults
FROM job_requests WHERE len(faults) > 0
"""

FAILURE_CAUSES = f"""
SELECT (SELECT job_type FROM job_requests WHERE job_id = task_id ORDER BY request_id DESC LIMIT 1) AS job_type,
       outcome, regexp_replace(fail_reason, '[0-9]+', '#', 'g') AS reason, count(*) AS jobs,
       min(last_report_at) AS first_seen, max(last_report_at) AS last_seen
FROM {JOB_OUTCOMES} WHERE outcome LIKE 'FAILED%' GROUP BY 1, 2, 3
"""
