SELECT object_key, replace(object_key, '.csv', '') AS dataset_name
FROM bucket_files
WHERE ends_with(object_key, '.csv')
