-- Per resolved model: calls, missing request model, NULL response model,
-- response models differing from the resolved one.
WITH calls AS (
    SELECT sp.attributes['gen_ai.request.model'] AS req,
           sp.attributes['gen_ai.response.model'] AS resp
    FROM (SELECT unnest(spans) AS sp FROM agent_sessions)
    WHERE sp IS NOT NULL
)
SELECT coalesce(nullif(req, ''), resp) AS model_request,
       count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE req IS NULL OR req = '')::BIGINT AS request_missing,
       count(*) FILTER (WHERE resp IS NULL)::BIGINT AS response_null,
       count(*) FILTER (WHERE resp IS NOT NULL AND resp IS DISTINCT FROM coalesce(nullif(req, ''), resp))::BIGINT AS response_differs
FROM calls
GROUP BY 1
