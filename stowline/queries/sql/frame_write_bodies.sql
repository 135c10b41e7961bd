SELECT uuid, octet_length(coalesce(content, '')) AS content_bytes,
    sha256(coalesce(content, '')) AS content_sha256,
    3 * 60 + strlen(E'\n--\nContent-Disposition: form-data; name="metadata"\n\n[\n\n'
        || E'\n]\n\n--\nContent-Disposition: form-data; name="file"; filename="'
        || a['filename'] || E'"\n\n' || E'\n----\n\n') AS frame_bytes
FROM checked_units WHERE len(errors) = 0
