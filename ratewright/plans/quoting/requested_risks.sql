-- The valid requests as rows to score.
SELECT request_id AS id, * FROM quote_features
