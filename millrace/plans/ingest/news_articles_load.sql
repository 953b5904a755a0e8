SELECT
    record_id, title, published_at, url,
    source.name AS source_name,
    author, image_url,
    coalesce(regexp_replace(content, '\.[^.]*\z', ''), '') AS content
FROM {{NEWS}}
