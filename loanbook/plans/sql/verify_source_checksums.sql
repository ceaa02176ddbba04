SELECT file_path,
    CASE WHEN file_bytes IS NULL THEN 'missing'
        WHEN source_manifest.file_path IS NULL THEN 'unlisted'
        WHEN ifnull(trim(pinned_sha256, ' '), '') = '' THEN 'unpinned'
        WHEN lower(trim(pinned_sha256, ' ')) = sha256(file_bytes) THEN 'match'
        ELSE 'mismatch' END AS verdict,
    nullif(
        first(source_files.file_path) OVER (
            PARTITION BY file_bytes ORDER BY delivered_at, source_files.file_path
        ),
        source_files.file_path
    ) AS copy_of
FROM source_files FULL JOIN source_manifest USING (file_path)
