-- The files that are named like weather answers, with their text as JSON (null if it is none).
SELECT file_name, modified_at, try_cast(document_text AS JSON) AS document
FROM weather_documents
WHERE starts_with(file_name, 'weather_') AND ends_with(file_name, '.json')
