import os

os.environ["PYTHONPATH"] = os.pathsep.join([os.path.abspath(os.path.join(os.path.dirname(__file__), "../..")), os.environ.get("PYTHONPATH", "")])
