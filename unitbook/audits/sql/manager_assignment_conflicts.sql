WITH checked AS (
    SELECT investor_id, agent_id, employee_code,
           (SELECT count(*) FROM managers WHERE employee_code = i.employee_code) AS code_matches,
           EXISTS (SELECT 1 FROM managers WHERE user_id = agent_id) AS has_agent,
           EXISTS (SELECT 1 FROM managers
                   WHERE user_id = agent_id AND employee_code = i.employee_code) AS agrees
    FROM investors i
)
SELECT investor_id, agent_id, employee_code, code_matches,
       CASE WHEN NOT has_agent AND code_matches = 0 THEN 'unassigned'
            WHEN NOT has_agent THEN 'no_agent'
            WHEN code_matches = 0 THEN 'no_code_match'
            WHEN NOT agrees THEN 'different'
            WHEN code_matches > 1 THEN 'ambiguous' END AS problem
FROM checked WHERE problem IS NOT NULL
