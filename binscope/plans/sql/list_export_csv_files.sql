SELECT row_number() OVER (ORDER BY path)::INTEGER AS load_order, path, size_bytes, modified_at
FROM (
  SELECT path, size_bytes, modified_at FROM export_files
  WHERE NOT is_dir AND path = 'landing/' || entry_name AND NOT contains(entry_name, '/')
    AND ends_with(entry_name, '.csv')
  ORDER BY path LIMIT 60
)
