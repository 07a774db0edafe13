-- Label-file rows with name and grade.
SELECT csv_name, row_no, image_name, grade FROM grade_manifest
